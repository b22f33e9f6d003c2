-- uses: sessions
WITH counted AS (
    SELECT direction, utmaction, [
        countapp, countweb, countips, countav, countssl, countcifs, countdlp, countdns, countemail, countwaf, countff,
        countssh
    ] AS counts
    FROM sessions
), by_engine AS (
    SELECT
        direction, utmaction, len(list_filter(counts, lambda n: n > 0)) AS fired, unnest(counts) AS engine_hits,
        unnest(['app', 'web', 'ips', 'av', 'ssl', 'cifs', 'dlp', 'dns', 'email', 'waf', 'ff', 'ssh']) AS engine
    FROM counted
)
SELECT
    direction, utmaction, engine, count(*) AS sessions, {total(engine_hits)} AS hits,
    count(*) FILTER (fired = 1) AS sole_sessions
FROM by_engine WHERE engine_hits > 0 GROUP BY ALL
