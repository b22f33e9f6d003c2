-- uses: sessions, current_verdicts
WITH RECURSIVE hops AS (
    SELECT srcip, dstip, ts FROM sessions WHERE direction = 'internal' AND NOT denied
        AND dstport IN (22, 23, 445, 3389, 5900)
), exposures(host_ip, since, is_seed) AS (
    SELECT srcip, to_timestamp(epoch(activity_date)), true FROM current_verdicts WHERE verdict = 'true_positive'
    UNION
    SELECT dstip, ts, false FROM exposures JOIN hops ON srcip = host_ip AND ts > since
)
SELECT host_ip, min(since) AS exposed_at, bool_or(is_seed) AS confirmed FROM exposures GROUP BY ALL
