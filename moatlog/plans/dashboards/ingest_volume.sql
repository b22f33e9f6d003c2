-- uses: headers
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY listener, hostname, epoch_us(received_at) // 1000000) AS rate FROM headers
)
SELECT
    listener, hostname, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS lines, {total(strlen(value))} AS bytes, max(rate) AS peak_lines_per_second
FROM rated GROUP BY ALL
