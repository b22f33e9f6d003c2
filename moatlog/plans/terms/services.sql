-- Sessions with their transport name, service key and protocol category.
-- uses: sessions
SELECT
    s.*,
    lower(keyword) AS transport_name,
    nullif(concat(lower(keyword), '/', dstport), '/') AS transport_port,
    CASE
        WHEN lower(keyword) IN ('tcp', 'udp') THEN coalesce(by_port.label, 'uncategorized')
        WHEN keyword IS NOT NULL THEN coalesce(by_name.label, 'uncategorized')
    END AS protocol_category
FROM sessions s
LEFT JOIN ip_protocols p ON p.proto = s.proto
LEFT JOIN code_labels by_port ON by_port.code_set = 'port_category' AND by_port.code = CAST(dstport AS VARCHAR)
LEFT JOIN code_labels by_name ON by_name.code_set = 'transport_category' AND by_name.code = lower(keyword)
