-- uses: sessions
SELECT
    devname, direction, count(*) AS logs, count(*) FILTER (sessionid IS NULL) AS logs_without_id,
    count(DISTINCT sessionid) AS sessions, count(sessionid) / nullif(count(DISTINCT sessionid), 0) AS logs_per_session
FROM sessions GROUP BY ALL
