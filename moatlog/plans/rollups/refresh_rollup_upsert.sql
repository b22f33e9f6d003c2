-- uses: forwarded
WITH clock AS (
    SELECT floor(epoch(max(received_at)) / 60) * 60 AS latest FROM fw_traffic
), grouped AS (
    SELECT
        minute_start, direction, srcip, transip, user_name, srcgroup, crlevel, srcinetsvc, srcreputation, srcintf,
        dstip, dstport, tranip, tranport, dstinetsvc, dstreputation, dstintf,
        rule_label, proto, service, app, appcat, action, utmaction, devname, vd,
        count(sessionid) AS sessions, list(measures) AS logs
    FROM forwarded, clock
    WHERE epoch(received_at) < latest - 120 OR epoch(minute_start) BETWEEN latest - 300 AND latest
    GROUP BY ALL
)
SELECT
    * EXCLUDE (logs),
    {per_measure(list_count(vals))} AS stats_count,
    {per_measure(list_min(vals))} AS stats_min,
    {per_measure(list_max(vals))} AS stats_max,
    {per_measure(list_avg(vals))} AS stats_avg,
    {per_measure(TRY_CAST(coalesce(list_sum(vals), 0) AS BIGINT))} AS stats_sum
FROM grouped
