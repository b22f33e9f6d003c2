-- uses: lines
SELECT
    {day(event_time)} AS event_date, f['devname'] AS devname, f['subtype'] AS subtype, f['level'] AS level,
    f['action'] AS action, count(*) AS events, count(DISTINCT lower(f['user'])) AS users,
    count(DISTINCT coalesce(f['srcip'], CASE f['subtype'] WHEN 'vpn' THEN f['remip'] END)) AS sources
FROM lines WHERE dataset = 'fgt.event' GROUP BY ALL
