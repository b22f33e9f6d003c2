-- uses: lines
SELECT
    line_id, event_time, hostname, f['type'] AS log_type, f['action'] AS action,
    f['srcip'] AS srcip, f['dstip'] AS dstip, message
FROM lines
WHERE listener = 'fgt' AND f['type'] IN ('traffic', 'utm') AND f['vd'] IN ('root', 'dmz')
    AND (f['action'] IN ('deny', 'block', 'blocked', 'dropped') OR f['utmaction'] = 'block')
    AND f['crlevel'] IS DISTINCT FROM 'low' AND contains(translate(message, 'HTPS', 'htps'), 'https')
