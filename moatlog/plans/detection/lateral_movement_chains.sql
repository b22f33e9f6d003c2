-- uses: sweeps, sweep_links
WITH RECURSIVE chains(host_ip, arrived, depth, origin) AS (
    SELECT srcip, TIMESTAMPTZ '-infinity', 0, srcip FROM sweeps
    UNION
    SELECT dstip, ts, depth + 1, origin FROM chains JOIN sweep_links ON srcip = host_ip AND ts > arrived
)
SELECT host_ip, (SELECT min(hour_start) FROM sweeps WHERE srcip = host_ip) AS first_sweep, depth, origin
FROM chains QUALIFY row_number() OVER (PARTITION BY host_ip ORDER BY depth DESC, origin) = 1
