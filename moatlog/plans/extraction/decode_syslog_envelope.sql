-- uses: headers
SELECT
    listener, line_id, header_form, priority, priority // 8 AS facility,
    ['emerg', 'alert', 'crit', 'err', 'warning', 'notice', 'info', 'debug'][priority % 8 + 1] AS severity,
    header_time, hostname, appname, procid, msgid, message
FROM headers
