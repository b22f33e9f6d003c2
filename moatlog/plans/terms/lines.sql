-- All raw lines with their fields as the map `f`, their event time and their dataset.
-- uses: headers, line_fields
WITH mapped AS (
    SELECT listener, line_id, map_from_entries(list((field_name, field_value))) AS f FROM line_fields GROUP BY ALL
), zoned AS (
    SELECT *, coalesce(f['tz'], CASE listener WHEN 'sandbox' THEN '+0000' ELSE '-0500' END) AS timezone
    FROM headers LEFT JOIN mapped USING (listener, line_id)
), timed AS (
    SELECT
        *,
        regexp_full_match(timezone, '[+-]\d\d[0-5]\d') AND timezone[2:] <= '1800' AS has_offset,
        CASE WHEN listener = 'agent' THEN {epoch(f['timestamp'])} END AS agent_time,
        CASE
            WHEN has_offset AND regexp_full_match(f['date'], '\d{4}-\d\d-\d\d')
                AND regexp_full_match(f['time'], '([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?')
                THEN TRY_CAST(f['date'] || ' ' || f['time'] || timezone AS TIMESTAMPTZ)
        END AS clock_time
    FROM zoned
)
SELECT
    *,
    coalesce(header_time, agent_time, clock_time, received_at) AS event_time,
    CAST(coalesce(cardinality(f), 0) AS INT) AS field_count,
    concat_ws(
        '.',
        listener,
        CASE listener WHEN 'edr' THEN replace(lower(f['MessageType']), ' ', '_') ELSE f['type'] END,
        CASE listener WHEN 'adc' THEN f['subtype'] END
    ) AS dataset
FROM timed
