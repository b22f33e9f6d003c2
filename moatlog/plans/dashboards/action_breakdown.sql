-- uses: sessions
WITH totals AS (
    SELECT direction, action, utmaction, count(*) AS sessions, {total(bytes)} AS bytes, {total(crscore)} AS risk_score
    FROM sessions GROUP BY ALL
)
SELECT
    *,
    100 * (sessions / nullif(sum(sessions) OVER same_direction, 0)) AS sessions_pct,
    100 * (bytes / nullif(sum(bytes) OVER same_direction, 0)) AS bytes_pct,
    100 * (risk_score / nullif(sum(risk_score) OVER same_direction, 0)) AS risk_pct
FROM totals WINDOW same_direction AS (PARTITION BY direction)
