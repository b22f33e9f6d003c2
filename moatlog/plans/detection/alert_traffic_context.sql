-- uses: lines, sessions
WITH alerts AS (
    SELECT line_id, event_time AS alert_time, f['src'] AS host_ip, f['name'] AS alert_name
    FROM lines WHERE listener = 'xdr' AND f['src'] IS NOT NULL
)
SELECT
    alerts.*, count(*) FILTER (ts < alert_time) AS sessions_before,
    count(*) FILTER (ts >= alert_time) AS sessions_after,
    count(*) FILTER (denied) AS denied_sessions, count(DISTINCT dstip) AS unique_dests, {total(bytes)} AS bytes
FROM alerts LEFT JOIN sessions ON srcip = host_ip AND abs(epoch_us(ts) - epoch_us(alert_time)) <= 900e6
GROUP BY ALL
