-- uses: lines
WITH mentions AS (
    SELECT DISTINCT line_id, event_time, f['type'] AS log_type, f['srcip'] AS srcip, f['dstip'] AS dstip,
        unnest(CASE f['type']
        WHEN 'traffic' THEN [
            f['srcip'], f['dstip'], f['transip'], f['tranip'], f['srcremote'], f['tunneldstip'], f['tunnelsrcip'],
            f['vipincomingip']
        ]
        WHEN 'utm' THEN list_concat(
            [f['srcip'], f['dstip'], f['botnetip'], f['locip'], f['remip'], f['trueclntip']], {items(f['ipaddr'])}
        )
    END) AS address
    FROM lines WHERE listener = 'fgt'
)
SELECT
    address, count(*) FILTER (log_type = 'traffic') AS traffic_lines, count(*) FILTER (log_type = 'utm') AS utm_lines,
    count(*) FILTER (address IN (srcip, dstip)) AS endpoint_lines, min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM mentions WHERE {is_address(address)} GROUP BY ALL
