-- The hours in which a host reached at least 20 internal addresses.
-- uses: sessions
SELECT srcip, hour_start FROM sessions WHERE direction = 'internal' GROUP BY ALL HAVING count(DISTINCT dstip) >= 20
