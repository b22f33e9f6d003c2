-- uses: sessions
SELECT
    srcip, dstip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS connections,
    count(*) FILTER (denied) AS denied_connections, {total(bytes)} AS bytes
FROM sessions WHERE direction IS NOT NULL GROUP BY ALL
