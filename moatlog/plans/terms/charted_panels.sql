-- The traffic panels of the charted periods, from a table of forwarded sessions.
WITH periods(period, since, until) AS (
    VALUES
        ('long', TIMESTAMPTZ '2024-01-26 07:13:20Z', TIMESTAMPTZ '2024-02-06 18:47:05Z'),
        ('day', TIMESTAMPTZ '2024-01-31 00:00:00Z', TIMESTAMPTZ '2024-02-01 00:00:00Z'),
        ('short', TIMESTAMPTZ '2024-02-01 13:20:30Z', TIMESTAMPTZ '2024-02-01 16:40:10Z')
), shown AS (
    SELECT period, direction, action, utmaction, sessionid, bytes, crscore,
        unnest(['actions', 'timeline', 'srcip', 'dstip', 'user_name', 'service']) AS panel,
        unnest([false, false, true, true, true, true]) AS ranked,
        unnest([NULL, strftime(timezone('UTC', ts), '%Y-%m-%d %H'), srcip, dstip, user_name, service]) AS item
    FROM $1 JOIN periods ON ts >= since AND ts < until
), totals AS (
    SELECT period, direction, panel, item, if(ranked, NULL, action) AS action, if(ranked, NULL, utmaction) AS utmaction,
        count(sessionid) AS sessions, TRY_CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
        TRY_CAST(coalesce(sum(crscore), 0) AS BIGINT) AS risk_score, avg(bytes) AS avg_bytes, ranked
    FROM shown WHERE item IS NOT NULL OR NOT ranked GROUP BY ALL
)
SELECT * EXCLUDE (ranked) FROM totals
QUALIFY NOT ranked OR row_number() OVER (PARTITION BY period, direction, panel ORDER BY sessions DESC, item) <= 25
