-- uses: firewall_lines
WITH labels AS (SELECT unnest(['hostname', 'device_name', 'vsys', 'type', 'subtype', 'direction']) AS label),
seen AS (
    SELECT DISTINCT label, CASE label WHEN 'hostname' THEN hostname WHEN 'direction' THEN direction
        ELSE f[label] END AS text
    FROM labels LEFT JOIN firewall_lines ON listener = 'panos'
)
SELECT label, coalesce(list(text ORDER BY text) FILTER (text IS NOT NULL), []) AS label_values,
    count(text) AS value_count
FROM seen GROUP BY ALL
