-- uses: lines
SELECT
    appname AS syslog_appname, hostname AS syslog_hostname, f['vd'] AS fg_vdom, f['type'] AS fgt_type,
    f['subtype'] AS fgt_subtype, count(*) AS entries, min(event_time) AS first_time, max(event_time) AS last_time
FROM lines WHERE listener = 'fgt' GROUP BY ALL
