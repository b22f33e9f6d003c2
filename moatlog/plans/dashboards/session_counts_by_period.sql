-- uses: sessions
SELECT period, period_start, devname, direction, count(*) AS logs, count(DISTINCT sessionid) AS sessions
FROM {in_counted_periods(sessions)} GROUP BY ALL
