-- uses: sessions
SELECT
    hour_start, direction, action, utmaction,
    count(*) AS sessions, {total(bytes)} AS bytes, {total(crscore)} AS risk_score
FROM sessions GROUP BY ALL
