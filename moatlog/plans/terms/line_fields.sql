-- One row per raw line and present field.
-- uses: headers, csv_pairs, cef_pairs
WITH cut AS (
    SELECT listener, line_id, CASE listener WHEN 'edr' THEN ':' ELSE '=' END AS mark, CASE listener
        WHEN 'edr' THEN string_split(message, ';')
        WHEN 'adc' THEN string_split(message, ',')
        ELSE regexp_extract_all(message, '(?s)[^ =]+="(?:[^"\\]|\\.?)*[^ ]*|[^ ]+')
    END AS pieces
    FROM headers WHERE listener IN ('fgt', 'mail', 'waf_cloud', 'waf_kv', 'agent', 'sandbox', 'edr', 'adc')
), halves AS (
    SELECT listener, line_id, place, piece[:strpos(piece, mark) - 1] AS name, piece[strpos(piece, mark) + 1:] AS text
    FROM (SELECT listener, line_id, mark, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM cut)
    WHERE strpos(piece, mark) > 1
), objects AS (
    SELECT listener, line_id, CASE WHEN json_valid(message) AND trim(message) LIKE '{%' THEN message END AS object
    FROM headers WHERE listener IN ('waf_json', 'collector')
), pairs AS (
    SELECT
        listener, line_id, place,
        CASE listener WHEN 'edr' THEN replace(name, ' ', '') ELSE trim(name, ' ') END AS name,
        CASE
            WHEN listener IN ('edr', 'adc') THEN trim(text, ' ')
            WHEN text LIKE '"%' THEN regexp_replace(regexp_extract(text, '(?s)"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])',
                '\1', 'g')
            ELSE text
        END AS text
    FROM halves
    UNION ALL
    SELECT
        listener, line_id, generate_subscripts(json_keys(object), 1),
        unnest(json_keys(object)), unnest(json_extract_string(object, '$.*'))
    FROM objects
    UNION ALL SELECT * FROM csv_pairs
    UNION ALL SELECT * FROM cef_pairs
)
SELECT listener, line_id, name AS field_name, arg_max(coalesce(text, ''), place) AS field_value
FROM pairs WHERE name <> ''
GROUP BY ALL HAVING field_value <> ''
