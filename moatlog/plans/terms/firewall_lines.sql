-- Both firewalls' lines, with the ends and the direction of those that describe a connection.
-- uses: lines
WITH ends AS (
    SELECT *, CASE
        WHEN listener = 'panos' THEN [f['src'], f['dst']]
        WHEN f['type'] = 'traffic' THEN [f['srcip'], f['dstip']]
        WHEN f['type'] = 'utm' THEN [coalesce(f['srcip'], f['locip']), coalesce(f['dstip'], f['remip'])]
    END AS ends
    FROM lines WHERE listener IN ('fgt', 'panos')
), valued AS (
    SELECT *, list_transform(ends, lambda address: {bits(address)}) AS both_bits FROM ends
)
SELECT *, ends[1] AS source_ip, ends[2] AS destination_ip, {direction(both_bits)} AS direction FROM valued
