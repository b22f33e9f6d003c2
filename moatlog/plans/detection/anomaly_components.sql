-- uses: sweeps, sweep_links
WITH RECURSIVE related AS (
    SELECT srcip, dstip FROM sweep_links UNION SELECT dstip, srcip FROM sweep_links
), reachable(host_ip, member) AS (
    SELECT srcip, srcip FROM sweeps
    UNION
    SELECT host_ip, dstip FROM reachable JOIN related ON srcip = member
)
SELECT
    host_ip, count(*) FILTER (member = host_ip) AS sweeps, min(member) AS incident,
    count(DISTINCT member) AS incident_size, min(hour_start) AS incident_start
FROM reachable JOIN sweeps ON srcip = member GROUP BY host_ip
