-- uses: lines
WITH limited AS (
    SELECT dataset, {day(event_time)} AS event_date, CASE
        WHEN dataset = 'fgt.traffic' THEN 15
        WHEN dataset = 'fgt.event' THEN 90
        WHEN dataset = 'fgt.utm' OR listener IN ('edr', 'mail', 'agent') THEN 30
        ELSE 365
    END AS retention_days
    FROM lines
)
SELECT *, count(*) AS rows_before, count(*) FILTER (event_date >= DATE '2024-02-15' - retention_days) AS rows_after
FROM limited GROUP BY ALL
