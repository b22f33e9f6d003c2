-- uses: addressed_lines, suffix_rules
WITH events AS (
    SELECT listener, line_id, event_time, f, source_ip FROM addressed_lines
    UNION ALL
    SELECT listener, line_id, event_time, f, CASE listener
        WHEN 'agent' THEN {found_address(f['srcip'])}
        WHEN 'xdr' THEN f['src']
        ELSE coalesce(nullif(f['srcip'], 'N/A'), nullif(f['cip'], 'N/A'))
    END
    FROM lines WHERE listener IN ('agent', 'xdr', 'sandbox')
), places(kind, listener, field_name) AS (
    VALUES
        ('address', 'fgt', 'botnetip'), ('address', 'fgt', 'dstip'), ('address', 'agent', 'dstip'),
        ('address', 'panos', 'dst'), ('domain', 'fgt', 'hostname'), ('domain', 'fgt', 'qname'),
        ('domain', 'agent', 'remotename'), ('file', 'panos', 'filedigest'), ('file', 'xdr', 'fileHash'),
        ('file', 'sandbox', 'sha256')
), mentions AS (
    SELECT *,
        CASE kind WHEN 'address' THEN text WHEN 'file' THEN lower(text) ELSE {domain_parts(text)}[2] END AS indicator,
        CASE field_name
            WHEN 'botnetip' THEN f['type'] = 'utm' AND {is_address(text)}
            WHEN 'hostname' THEN f['subtype'] = 'webfilter' AND f['action'] IN ('block', 'blocked')
            WHEN 'sha256' THEN f['action'] = 'harmful'
        END AS flags
    FROM (SELECT *, f[field_name] AS text FROM events JOIN places USING (listener) WHERE text IS NOT NULL), suffix_rules
), indicators AS (
    SELECT kind, indicator, min(event_time) AS flagged_at FROM mentions WHERE flags GROUP BY ALL
), sightings AS (
    SELECT DISTINCT kind, indicator, listener, line_id, event_time, source_ip
    FROM mentions WHERE field_name <> 'botnetip'
)
SELECT
    kind, indicator, source_ip, flagged_at, count(*) AS sightings,
    count(*) FILTER (event_time < flagged_at) AS earlier_sightings, min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM sightings JOIN indicators USING (kind, indicator) GROUP BY ALL
