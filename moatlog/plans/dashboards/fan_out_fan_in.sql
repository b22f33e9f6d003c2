-- uses: session_sides
SELECT direction, side, entity, count(DISTINCT peer) AS peers, count(DISTINCT dstport) AS ports, count(*) AS sessions
FROM session_sides WHERE direction IS NOT NULL GROUP BY ALL
