-- uses: lines
WITH records AS (
    SELECT line_id, f, CASE WHEN f IS NOT NULL THEN message END AS record FROM lines WHERE listener = 'collector'
), members AS (
    SELECT
        line_id, generate_subscripts(json_keys(record, 'metadata'), 1) AS place,
        unnest(json_keys(record, 'metadata')) AS label, unnest(json_extract(record, '$.metadata.*')) AS member
    FROM records
), labels AS (
    SELECT line_id, 0 AS layer, 'tenant' AS label, 'default' AS text FROM records
    UNION ALL SELECT line_id, 0, 'source_type', f['source_type'] FROM records
    UNION ALL SELECT line_id, 1, label, json_extract_string(member, '$')
    FROM (SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY line_id, label))
    WHERE json_type(member) NOT IN ('OBJECT', 'ARRAY')
)
SELECT line_id, label, arg_max(text, layer) AS label_value FROM labels WHERE text <> '' AND label <> '' GROUP BY ALL
