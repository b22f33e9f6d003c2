-- uses: forwarded, address_places
SELECT
    minute_start, direction, srcip, transip, dstip, tranip, user_name, count(sessionid) AS sessions,
    s.country_iso_code AS source_country, sn.country_iso_code AS source_nat_country,
    d.country_iso_code AS destination_country, dn.country_iso_code AS destination_nat_country,
    list_filter([srcip, transip, dstip, tranip], lambda item: item IS NOT NULL) AS related_ips,
    'transforms' AS stream_type, 'traffic' AS log_type, subtype, policytype,
    CAST(date_trunc('month', event_date) AS DATE) AS month_start
FROM forwarded
LEFT JOIN address_places s ON s.address = srcip
LEFT JOIN address_places sn ON sn.address = transip
LEFT JOIN address_places d ON d.address = dstip
LEFT JOIN address_places dn ON dn.address = tranip
GROUP BY ALL
