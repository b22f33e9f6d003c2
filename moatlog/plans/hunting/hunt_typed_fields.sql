-- uses: typed_fields
WITH valued AS (
    SELECT *, {bits(ip_value)} AS address_bits FROM typed_fields
), by_line AS (
    SELECT
        line_id,
        max(ip_value) FILTER (field_name = 'srcip') AS srcip,
        max(ip_value) FILTER (field_name = 'dstip') AS dstip,
        max(ip_value) FILTER (field_name = 'remip') AS remip,
        max(long_value) FILTER (field_name = 'dstport') AS dstport,
        max(long_value) FILTER (field_name = 'sentbyte') AS sentbyte,
        coalesce(list(field_name ORDER BY field_name) FILTER (malformed), []) AS malformed_fields,
        bool_or(address_bits LIKE '4:1100011000010010%' OR address_bits LIKE '6:11111101%')
            FILTER (field_name IN ('srcip', 'dstip', 'remip')) AS watched
    FROM valued GROUP BY line_id
)
SELECT hunt, line_id, f['type'] AS log_type, event_time, srcip, dstip, remip, dstport, sentbyte, malformed_fields
FROM by_line
JOIN (SELECT * FROM lines WHERE listener = 'fgt') USING (line_id),
    (VALUES ('large_upload'), ('high_port'), ('watched_network'), ('malformed')) AS hunts (hunt)
WHERE CASE hunt
    WHEN 'large_upload' THEN sentbyte >= 100000
    WHEN 'high_port' THEN dstport BETWEEN 1024 AND 65535
    WHEN 'watched_network' THEN watched
    ELSE len(malformed_fields) > 0
END
