-- Session logs with the terms derived from them.
-- uses: session_addresses
SELECT
    t.*,
    s.bits AS src_bits,
    d.bits AS dst_bits,
    sn.bits AS src_nat_bits,
    dn.bits AS dst_nat_bits,
    {inside(s.bits)} AS src_inside,
    {direction([s.bits, d.bits])} AS direction,
    sentbyte + rcvdbyte AS bytes,
    coalesce(action = 'deny' OR utmaction = 'block', false) AS denied,
    coalesce(srcuser, unauthuser) AS user_name,
    concat(policyid, ' - ', policyname) AS rule_label,
    to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start,
    to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
    {day(ts)} AS event_date
FROM fw_traffic t
LEFT JOIN session_addresses s ON s.address = srcip
LEFT JOIN session_addresses d ON d.address = dstip
LEFT JOIN session_addresses sn ON sn.address = transip
LEFT JOIN session_addresses dn ON dn.address = tranip
