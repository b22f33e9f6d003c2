-- uses: lines
SELECT line_id, f['type'] AS log_type, event_time, message, field_count, f['user'] AS user_name, f['msg'] AS msg
FROM lines WHERE listener = 'fgt' AND f['type'] IN ('traffic', 'utm', 'event')
