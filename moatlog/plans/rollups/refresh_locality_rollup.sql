-- uses: forwarded
WITH paired AS (
    SELECT *, {locality(src_bits)} || '2' || {locality(dst_bits)} AS locality_pair
    FROM forwarded, (SELECT floor(epoch(max(received_at)) / 120) * 120 + 120 AS due FROM fw_traffic)
    WHERE epoch(received_at) <= due - 120 OR epoch(minute_start) BETWEEN due - 300 AND due
), grouped AS (
    SELECT
        minute_start, locality_pair, srcip, dstip, srcintf, dstintf, devname, rule_label,
        service, protocol_category, app, appcat, action, utmaction, vd,
        CASE WHEN locality_pair LIKE 'private%' THEN user_name END AS user_name,
        CASE WHEN locality_pair LIKE 'private%' THEN srcgroup END AS srcgroup,
        CASE WHEN locality_pair LIKE 'private%' THEN srcname END AS srcname,
        CASE WHEN locality_pair LIKE 'private%' THEN srchwvendor END AS srchwvendor,
        CASE WHEN locality_pair = 'private2private' THEN dstuser END AS dstuser,
        CASE WHEN locality_pair <> 'private2public' THEN dsthwvendor END AS dsthwvendor,
        CAST(date_trunc('week', event_date) AS DATE) AS week_start,
        count(sessionid) AS sessions, list(measures) AS logs
    FROM paired WHERE regexp_full_match(locality_pair, '(private|public)2(private|public)') GROUP BY ALL
)
SELECT
    * EXCLUDE (logs),
    {per_measure(list_count(vals))} AS stats_count,
    {per_measure(list_min(vals))} AS stats_min,
    {per_measure(list_max(vals))} AS stats_max,
    {per_measure(list_avg(vals))} AS stats_avg,
    {per_measure(TRY_CAST(coalesce(list_sum(vals), 0) AS BIGINT))} AS stats_sum
FROM grouped
