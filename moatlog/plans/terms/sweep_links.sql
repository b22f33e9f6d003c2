-- When a sweep of one host first got through to another sweeping host.
-- uses: sessions, sweeps
SELECT srcip, dstip, min(ts) AS ts
FROM sessions JOIN sweeps USING (srcip, hour_start)
WHERE direction = 'internal' AND NOT denied AND srcip <> dstip AND dstip IN (SELECT srcip FROM sweeps)
GROUP BY ALL
