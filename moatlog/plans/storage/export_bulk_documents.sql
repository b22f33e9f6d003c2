-- uses: lines
SELECT
    line_id, 'create' AS operation, 'logs-' || dataset || '-default' AS index_name, event_time,
    f['srcip'] AS source_ip, f['dstip'] AS destination_ip, f['url'] AS url_original,
    nullif(regexp_extract(f['url'], '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '') AS url_path,
    false AS has_url_query
FROM lines WHERE listener = 'fgt' AND f['type'] IN ('traffic', 'utm', 'event')
