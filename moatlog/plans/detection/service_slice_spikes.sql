-- uses: sessions
WITH hourly AS (
    SELECT srcip, label AS category, hour_start, count(*) AS connections, {total(sentbyte)} AS sent_bytes
    FROM sessions JOIN code_labels ON code_set = 'port_category' AND code = CAST(dstport AS VARCHAR)
    WHERE src_inside AND proto IN (6, 17) GROUP BY ALL
), shared AS (
    SELECT *, 100 * connections / sum(connections) OVER (PARTITION BY srcip, hour_start) AS share_pct FROM hourly
)
SELECT
    h.srcip, h.category, h.hour_start, h.connections, count(*) AS earlier_hours, avg(past.connections) AS earlier_mean,
    h.sent_bytes, h.share_pct
FROM shared h JOIN hourly past ON past.srcip = h.srcip AND past.category = h.category AND past.hour_start < h.hour_start
WHERE h.connections >= 5
GROUP BY ALL HAVING sum(h.connections) > 3 * sum(past.connections)
