-- uses: firewall_lines
SELECT
    line_id, CASE WHEN f['type'] IN ('traffic', 'utm', 'event') THEN f['type'] ELSE 'unmatched' END AS route,
    dataset, event_time, {day(event_time)} AS event_date, hostname, f['vd'] AS vd, f['subtype'] AS subtype,
    f['policytype'] AS policytype, CASE f['type'] WHEN 'traffic' THEN f['logid'] END AS logid, direction, message
FROM firewall_lines WHERE listener = 'fgt'
