-- uses: sessions
WITH firewalls AS (
    SELECT 'firewall' AS filter_name, devname AS filter_value, count(*) AS hits
    FROM sessions WHERE devname IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 25
), on_firewalls AS (
    SELECT * FROM sessions WHERE devname IN (SELECT filter_value FROM firewalls)
), vdoms AS (
    SELECT 'vdom', vd, count(*) FROM on_firewalls WHERE vd IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 25
), chosen AS (
    SELECT * FROM on_firewalls WHERE vd IN (SELECT vd FROM vdoms)
), subtypes AS (
    SELECT 'subtype', subtype, count(*) FROM chosen WHERE subtype IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 25
), directions AS (
    SELECT 'direction', direction, count(*) FROM chosen WHERE direction IS NOT NULL GROUP BY ALL
)
SELECT
    filter_name, filter_value,
    CAST(row_number() OVER (PARTITION BY filter_name ORDER BY hits DESC, filter_value) AS INT) AS place, hits
FROM (FROM firewalls UNION ALL FROM vdoms UNION ALL FROM subtypes UNION ALL FROM directions)
