-- Each session once from the side of its source and once from that of its destination.
-- uses: sessions
SELECT *, 'source' AS side, srcip AS entity, src_bits AS bits, dstip AS peer FROM sessions
UNION ALL SELECT *, 'destination', dstip, dst_bits, srcip FROM sessions
