-- uses: sessions
WITH hourly AS (
    SELECT srcip, hour_start, count(DISTINCT dstip) AS unique_dests FROM sessions WHERE src_inside GROUP BY ALL
), compared AS (
    SELECT
        h.*, count(*) AS baseline_hours, avg(past.unique_dests) AS baseline_mean,
        stddev_pop(past.unique_dests) AS baseline_stddev, max(past.unique_dests) AS baseline_max
    FROM hourly h JOIN hourly past
        ON past.srcip = h.srcip AND epoch(h.hour_start) - epoch(past.hour_start) BETWEEN 3600 AND 168 * 3600
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, (unique_dests - baseline_mean) / greatest(baseline_stddev, 1) AS score,
    unique_dests > baseline_max AS above_max
FROM compared
