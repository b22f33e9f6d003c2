-- Both firewalls' traffic lines with the terms derived from them.
-- uses: logged_sessions
SELECT *,
    if(listener = 'fgt', 'fgt.traffic', 'panos.TRAFFIC') AS dataset,
    {direction(both_bits)} AS direction,
    TRY_CAST(CAST(sentbyte AS HUGEINT) + rcvdbyte AS BIGINT) AS bytes,
    coalesce(srcuser, unauthuser) AS user_name,
    {day(ts)} AS event_date
FROM (SELECT *, list_transform([srcip, dstip], lambda address: {bits(address)}) AS both_bits FROM logged_sessions)
