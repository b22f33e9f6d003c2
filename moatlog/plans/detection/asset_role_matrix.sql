-- uses: sessions, address_assets
SELECT
    direction, s.asset_role AS source_role, d.asset_role AS destination_role, d.critical AS destination_critical,
    count(*) AS sessions, count(*) FILTER (denied) AS denied_sessions, count(DISTINCT srcip) AS sources,
    {total(bytes)} AS bytes
FROM sessions LEFT JOIN address_assets s ON s.address = srcip LEFT JOIN address_assets d ON d.address = dstip
GROUP BY ALL
