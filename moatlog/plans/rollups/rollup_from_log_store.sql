-- uses: logged_sessions
WITH valued AS (
    SELECT *, list_transform([srcip, dstip], lambda address: {bits(address)}) AS both_bits
    FROM logged_sessions
    WHERE listener = 'fgt' AND subtype = 'forward' AND policytype = 'policy' AND logid IS DISTINCT FROM '0000000020'
), forwarded AS (
    SELECT *,
        {direction(both_bits)} AS direction,
        to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start,
        coalesce(srcuser, unauthuser) AS user_name,
        concat(policyid, ' - ', policyname) AS rule_label,
        [
            crscore, TRY_CAST(CAST(sentbyte AS HUGEINT) + rcvdbyte AS BIGINT), sentbyte, rcvdbyte,
            TRY_CAST(CAST(sentpkt AS HUGEINT) + rcvdpkt AS BIGINT), sentpkt, rcvdpkt, {nanos(CAST(duration AS VARCHAR))},
            countapp, countweb, countips, countav, countssl, countcifs, countdlp, countdns, countemail, countwaf,
            countff, countssh
        ] AS measures
    FROM valued WHERE direction IS NOT NULL
), grouped AS (
    SELECT
        minute_start, direction, srcip, transip, user_name, srcgroup, crlevel, srcinetsvc, srcreputation, srcintf,
        dstip, dstport, tranip, tranport, dstinetsvc, dstreputation, dstintf,
        rule_label, proto, service, app, appcat, action, utmaction, devname, vd,
        count(sessionid) AS sessions, list(measures) AS logs
    FROM forwarded GROUP BY ALL
)
SELECT
    * EXCLUDE (logs),
    {per_measure(list_count(vals))} AS stats_count,
    {per_measure(list_min(vals))} AS stats_min,
    {per_measure(list_max(vals))} AS stats_max,
    {per_measure(list_avg(vals))} AS stats_avg,
    {per_measure(TRY_CAST(coalesce(list_sum(vals), 0) AS BIGINT))} AS stats_sum
FROM grouped
