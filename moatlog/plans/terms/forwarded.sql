-- The sessions that rollups count, with the list of their measures.
-- uses: services
SELECT *, [
    crscore, bytes, sentbyte, rcvdbyte, sentpkt + rcvdpkt, sentpkt, rcvdpkt, {nanos(CAST(duration AS VARCHAR))},
    countapp, countweb, countips, countav, countssl, countcifs, countdlp, countdns, countemail, countwaf, countff,
    countssh
] AS measures
FROM services
WHERE subtype = 'forward' AND policytype = 'policy' AND logid IS DISTINCT FROM '0000000020' AND direction IS NOT NULL
