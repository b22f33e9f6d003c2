-- uses: sessions
WITH contacts AS (
    SELECT srcip, hour_start, dstip, min(received_at) AS arrived, count(*) AS logs, count(*) FILTER (denied) AS refused
    FROM sessions WHERE direction = 'internal' GROUP BY ALL
)
SELECT
    srcip, hour_start, list(arrived ORDER BY arrived)[20] AS raised_at, count(*) AS unique_dests,
    {total(logs)} AS connections, {total(refused)} AS denied_connections
FROM contacts GROUP BY ALL HAVING count(*) >= 20
