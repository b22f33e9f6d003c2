-- uses: sessions
SELECT
    to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute_start, devname, direction, action,
    count(*) AS sessions, {total(bytes)} AS bytes, {total(crscore)} AS risk_score
FROM sessions GROUP BY ALL
