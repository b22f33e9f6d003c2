-- uses: sessions
WITH calls AS (
    SELECT DISTINCT srcip, dstip, dstport, ts FROM sessions
    WHERE direction = 'outbound' AND logid IS DISTINCT FROM '0000000020'
), spaced AS (
    SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY srcip, dstip, dstport ORDER BY ts)) / 1e6 AS gap
    FROM calls
)
SELECT
    srcip, dstip, dstport, count(*) AS calls, avg(gap) AS mean_gap_seconds, stddev_pop(gap) / avg(gap) AS jitter,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM spaced GROUP BY ALL HAVING count(gap) >= 10 AND jitter <= 0.2
