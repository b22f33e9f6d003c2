-- uses: lines
WITH local AS (
    SELECT *, CASE WHEN has_offset THEN make_timestamp(epoch_us(coalesce(clock_time, received_at))) + to_minutes(
        60 * TRY_CAST(timezone[:3] AS INT) + TRY_CAST(timezone[1] || timezone[4:] AS INT)
    ) END AS wall_clock
    FROM lines WHERE listener = 'fgt'
)
SELECT
    line_id, coalesce(clock_time, received_at) AS event_time,
    CASE
        WHEN regexp_full_match(f['eventtime'], '\d{13,}')
            THEN timezone('UTC', epoch_ms(TRY_CAST(f['eventtime'][:13] AS BIGINT)))
        ELSE {epoch(f['eventtime'])}
    END AS event_start,
    timezone, f['tz'] IS NULL AS timezone_defaulted, clock_time IS NULL AS clock_failed,
    strftime(wall_clock, '%H') AS hour_of_day, strftime(wall_clock, '%A') AS day_of_week,
    strftime(wall_clock, '%W') AS week_of_year,
    CASE WHEN length(f['logid']) >= 6 THEN f['logid'][-6:] END AS message_id,
    CASE f['type'] WHEN 'traffic' THEN f['policyid'] || ' - ' || coalesce(f['policyname'],
        'NoRuleName') END AS rule_label,
    f['devid'] AS serial_number, f['devname'] AS hostname, f['level'] AS log_level
FROM local
