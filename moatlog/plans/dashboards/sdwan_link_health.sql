-- uses: lines
WITH probes AS (
    SELECT *, TRY_CAST(regexp_extract(f['latency'], '^\d{1,9}(\.\d+)?$') AS DOUBLE) AS latency
    FROM lines WHERE dataset = 'fgt.event' AND f['subtype'] = 'sdwan'
)
SELECT
    f['devname'] AS devname, f['interface'] AS interface, {day(event_time)} AS event_date, count(*) AS probes,
    count(*) FILTER (latency IS NULL) AS unmeasured,
    min(latency) AS min_latency, avg(latency) AS avg_latency, max(latency) AS max_latency
FROM probes GROUP BY ALL
