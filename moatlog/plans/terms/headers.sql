-- All raw lines with their syslog header and payload.
WITH raw AS (
    SELECT 'fgt' AS listener, line_id, received_at, peer, value FROM fgt_syslog
    UNION ALL SELECT 'panos', line_id, received_at, peer, value FROM panos_syslog
    UNION ALL SELECT listener, line_id, received_at, peer, value FROM appliance_syslog
), tried AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(value, '^<(\d{1,3})>', 1) AS INT) AS pri,
        regexp_extract(
            value,
            '(?s)^<\d+>1 ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) (?:-|(?:\[(?:[^\]\\]|\\.)*\])+)(?: |$)(.*)',
            ['time', 'host', 'app', 'procid', 'msgid', 'payload']
        ) AS modern,
        regexp_extract(
            value,
            '(?s)^<\d+>((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [ 1-9]\d \d\d:\d\d:\d\d) ([^ ]+)(?: |$)(.*)',
            ['time', 'host', 'payload']
        ) AS classic
    FROM raw
), formed AS (
    SELECT *, CASE
        WHEN pri IS NULL OR pri > 191 THEN 'none'
        WHEN modern.host <> '' THEN 'rfc5424'
        WHEN classic.host <> '' THEN 'rfc3164'
        ELSE 'bare'
    END AS header_form
    FROM tried
)
SELECT
    listener, line_id, received_at, peer, value, header_form,
    CASE WHEN header_form <> 'none' THEN pri END AS priority,
    CASE
        WHEN header_form = 'rfc5424'
            AND regexp_full_match(modern.time, '(?i)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(upper(modern.time) AS TIMESTAMPTZ)
        WHEN header_form = 'rfc3164'
            THEN timezone('UTC', try_strptime(year({day(received_at)}) || ' ' || classic.time, '%Y %b %d %H:%M:%S'))
    END AS header_time,
    nullif(CASE header_form WHEN 'rfc5424' THEN modern.host WHEN 'rfc3164' THEN classic.host END, '-') AS hostname,
    CASE header_form WHEN 'rfc5424' THEN nullif(modern.app, '-') END AS appname,
    CASE header_form WHEN 'rfc5424' THEN nullif(modern.procid, '-') END AS procid,
    CASE header_form WHEN 'rfc5424' THEN nullif(modern.msgid, '-') END AS msgid,
    nullif(CASE header_form
        WHEN 'rfc5424' THEN modern.payload
        WHEN 'rfc3164' THEN classic.payload
        WHEN 'bare' THEN regexp_replace(value, '^<\d+>', '')
        ELSE value
    END, '') AS message
FROM formed
