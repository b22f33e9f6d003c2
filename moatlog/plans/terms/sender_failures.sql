-- The lines and failures of each listener and sender.
-- uses: lines
WITH flagged AS (
    SELECT
        listener, peer,
        header_form = 'none' AND listener <> 'collector' AS headless,
        field_count = 0 AS unparsed,
        coalesce(header_time, agent_time) IS NULL AND clock_time IS NOT NULL AND f['tz'] IS NULL AS defaulted,
        coalesce(header_time, agent_time, clock_time) IS NULL AS timeless
    FROM lines
)
SELECT
    listener, peer, count(*) AS lines, count(*) FILTER (headless) AS no_header, count(*) FILTER (unparsed) AS no_fields,
    count(*) FILTER (defaulted) AS default_timezone, count(*) FILTER (timeless) AS receive_time_used,
    count(*) FILTER (headless OR unparsed OR defaulted) AS tagged
FROM flagged GROUP BY ALL
