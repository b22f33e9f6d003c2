-- Each session of a table once for every counted period that holds it, under its direction and under 'any'.
SELECT * EXCLUDE (start) REPLACE (unnest([direction, 'any']) AS direction), timezone('UTC', start) AS period_start
FROM (
    SELECT *, unnest(['day', 'week', 'custom']) AS period, unnest([
        CAST(event_date AS TIMESTAMP),
        CAST(date_trunc('week', event_date) AS TIMESTAMP),
        CASE
            WHEN ts >= TIMESTAMPTZ '2024-01-26 07:00:00Z' AND ts < TIMESTAMPTZ '2024-02-06 19:00:00Z'
            THEN TIMESTAMP '2024-01-26 07:00:00'
        END
    ]) AS start
    FROM $1
)
WHERE start IS NOT NULL
