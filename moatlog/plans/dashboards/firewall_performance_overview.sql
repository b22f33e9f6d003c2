-- uses: lines
WITH logs AS (
    SELECT
        f, f['serial'] AS serial, f['type'] = 'TRAFFIC' AS is_session, {int(f['bytes'])} AS bytes,
        to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, floor(epoch(event_time) / 60) AS minute
    FROM lines WHERE dataset IN ('panos.TRAFFIC', 'panos.SYSTEM')
), rated AS (
    SELECT *, count(*) FILTER (is_session) OVER same_minute AS minute_sessions,
        sum(bytes) OVER same_minute AS minute_bytes
    FROM logs WINDOW same_minute AS (PARTITION BY serial, minute)
)
SELECT
    serial, hour_start, max(f['device_name']) AS device_name,
    count(*) FILTER (is_session) AS sessions,
    count(*) FILTER (is_session AND f['action'] <> 'allow') AS denied_sessions,
    count(*) FILTER (f['session_end_reason'] LIKE 'tcp-rst%') AS reset_sessions,
    count(*) FILTER (f['session_end_reason'] = 'aged-out') AS aged_out_sessions,
    count(*) FILTER (NOT is_session) AS system_events,
    count(*) FILTER (NOT is_session AND f['severity'] IN ('high', 'critical')) AS severe_system_events,
    count(*) FILTER (is_session) / 3600 AS sessions_per_second,
    max(minute_sessions) / 60 AS peak_sessions_per_second,
    coalesce(sum(bytes), 0) * 8 / 3600 AS bits_per_second,
    max(coalesce(minute_bytes, 0)) * 8 / 60 AS peak_bits_per_second,
    coalesce(sum({int(f['packets'])}), 0) / 3600 AS packets_per_second,
    avg({int(f['elapsed'])}) AS mean_session_seconds
FROM rated GROUP BY ALL
