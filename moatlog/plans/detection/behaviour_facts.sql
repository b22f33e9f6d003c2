-- uses: sessions
WITH grained AS (
    SELECT *, 'minute' AS grain, minute_start AS window_start FROM sessions
    UNION ALL SELECT *, 'hour', hour_start FROM sessions
), scoped AS (
    SELECT *, 'pair' AS scope, srcip AS entity, dstip AS peer FROM grained
    UNION ALL SELECT *, 'source', srcip, NULL FROM grained
    UNION ALL SELECT *, 'network', regexp_replace(srcip, '\d+$', '0/24'), NULL FROM grained WHERE src_bits LIKE '4:%'
)
SELECT
    grain, scope, window_start, entity, peer, count(*) AS connections, count(DISTINCT dstip) AS unique_dests,
    avg(duration) AS avg_duration, 100 * avg(CAST(denied AS INT)) AS failed_pct, {total(bytes)} AS bytes
FROM scoped WHERE direction IS NOT NULL GROUP BY ALL
