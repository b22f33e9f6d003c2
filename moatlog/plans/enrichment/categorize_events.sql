-- uses: lines
SELECT
    line_id, f['type'] AS log_type, CASE WHEN f['crscore'] IS NULL THEN 'event' ELSE 'alert' END AS kind,
    CASE f['type'] WHEN 'traffic' THEN 'network' ELSE map(
        ['virus', 'webfilter', 'waf', 'ips', 'ssl', 'dlp', 'filefilter', 'cifs', 'emailfilter'],
        ['malware', 'web', 'web', 'intrusion_detection', 'certificate', 'file', 'file', 'file', 'email']
    )[f['subtype']] END AS category,
    {present(CASE f['type']
        WHEN 'traffic' THEN [
            'connection',
            CASE WHEN f['action'] = 'deny' OR f['utmaction'] = 'block' THEN 'denied' ELSE 'allowed' END,
            CASE f['action'] WHEN 'start' THEN 'start' ELSE 'end' END,
            CASE WHEN f['action'] IN ('dns', 'ip-conn') THEN 'error' END,
            CASE WHEN f['app'] IS NOT NULL THEN 'protocol' END
        ]
        ELSE ['connection', CASE
            WHEN f['action'] IN ('pass', 'detected', 'passthrough', 'permit', 'monitored') THEN 'allowed'
            WHEN f['action'] IN ('block', 'blocked', 'dropped') THEN 'denied'
        END]
    END)} AS event_types
FROM lines WHERE listener = 'fgt' AND f['type'] IN ('traffic', 'utm')
