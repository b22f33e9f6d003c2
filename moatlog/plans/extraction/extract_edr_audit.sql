-- uses: lines
WITH sentences(pattern_no, pattern, names) AS (VALUES
    (1, 'Event (\d+) was (\w+)', ['event_id', 'action']),
    (2, '^(.*?) to "(.*?)" for event (\d+)', ['action', 'classification', 'event_id']),
    (3, 'Collector \[.*?\] state was (\w+) to "(.*?)"', ['action', 'device_state']),
    (4, 'Collector \[.*?\] was (\w+) and added to the system', ['action']),
    (5, 'Application \[(.*?)\] version \[(.*?)\] from vendor \[(.*?)\] was marked as (\w+)',
        ['application', 'app_version', 'app_vendor', 'action']),
    (6, 'Exception from event (\d+) on .*? by \[.*?\] was (\w+)', ['event_id', 'action']),
    (7, 'Exception from event ID (\d+) was created for Collector group\(s\) \[(.*?)\] to destination/s \[(.*?)\]'
        || ' and user/s \[(.*?)\] with the following comment(.*)',
        ['event_id', 'new_group', 'destination', 'users', 'comment']),
    (8, 'Collector \[(.*?)\] was (\w+) from Collector group \[(.*?)\] to collector group \[(.*?)\]',
        ['component', 'action', 'old_group', 'new_group']),
    (9, 'Collector \[.*?\] was (\w+)', ['action'])
), audits AS (
    SELECT line_id, f['Description'] AS text FROM lines WHERE listener = 'edr' AND f['Description'] IS NOT NULL
), found AS (
    SELECT line_id, pattern_no, map(
        names, list_transform(names, lambda name, i: regexp_extract_all(text, '(?s)' || pattern, CAST(i AS INT))[1])
    ) AS v
    FROM audits LEFT JOIN sentences ON regexp_matches(text, '(?s)' || pattern)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY pattern_no) = 1
)
SELECT
    line_id, pattern_no, v['action'] AS action, v['event_id'] AS event_id, v['classification'] AS classification,
    v['device_state'] AS device_state, v['application'] AS application, v['app_version'] AS app_version,
    v['app_vendor'] AS app_vendor, v['component'] AS component, v['old_group'] AS old_group,
    v['new_group'] AS new_group, v['destination'] AS destination, v['users'] AS users, v['comment'] AS comment
FROM found
