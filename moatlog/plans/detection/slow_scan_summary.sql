-- uses: sessions
WITH internal AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY srcip, event_date, denied ORDER BY ts) AS gap
    FROM sessions WHERE direction = 'internal'
)
SELECT
    srcip, event_date, count(DISTINCT dstip) FILTER (denied) AS targets, count(*) FILTER (denied) AS attempts,
    list_sort(list_distinct(list(dstport) FILTER (denied))) AS ports,
    min(ts) FILTER (denied) AS first_seen, max(ts) FILTER (denied) AS last_seen,
    median(gap / 1e6) FILTER (denied AND gap > 0) AS median_gap_seconds,
    100 * avg(CAST(NOT denied AS INT)) AS success_pct
FROM internal GROUP BY srcip, event_date HAVING targets >= 20
