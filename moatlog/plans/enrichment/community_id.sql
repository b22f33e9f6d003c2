-- uses: sessions
WITH ordered AS (
    SELECT *, list_sort([
        struct_pack(address := src_bits[3:], port := lpad(bin(srcport), 16, '0')),
        struct_pack(address := dst_bits[3:], port := lpad(bin(dstport), 16, '0'))
    ]) AS ends
    FROM sessions
), packed AS (
    SELECT log_id, CASE
        WHEN length(src_bits) = length(dst_bits) AND proto BETWEEN 0 AND 255 AND proto NOT IN (1, 58)
        THEN repeat('0', 16) || ends[1].address || ends[2].address || lpad(bin(proto), 8, '0') || repeat('0', 8) || CASE
            WHEN proto NOT IN (6, 17, 132) THEN ''
            WHEN srcport BETWEEN 0 AND 65535 AND dstport BETWEEN 0 AND 65535 THEN ends[1].port || ends[2].port
        END
    END AS flow
    FROM ordered
)
SELECT log_id, '1:' || base64(unhex(sha1(unbin(flow)))) AS community_id FROM packed
