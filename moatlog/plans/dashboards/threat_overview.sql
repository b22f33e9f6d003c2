-- uses: firewall_lines
SELECT
    listener, direction, f['subtype'] AS subtype,
    CASE listener WHEN 'fgt' THEN coalesce(f['attack'], f['virus']) ELSE f['threatid'] END AS threat,
    f['action'] AS action, count(*) AS hits,
    count(DISTINCT source_ip) AS sources, count(DISTINCT destination_ip) AS destinations,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM firewall_lines WHERE dataset IN ('fgt.utm', 'panos.THREAT') GROUP BY ALL
