-- uses: sessions
SELECT log_id, {address_class(src_bits)} AS source_type, {address_class(dst_bits)} AS destination_type FROM sessions
