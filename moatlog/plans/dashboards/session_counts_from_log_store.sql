-- uses: stored_traffic
SELECT period, period_start, dataset, devname, direction, count(*) AS logs, count(DISTINCT sessionid) AS sessions
FROM {in_counted_periods(stored_traffic)} GROUP BY ALL
