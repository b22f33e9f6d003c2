-- uses: lines, line_fields
WITH taken AS (
    SELECT listener, line_id, listener AS product, f['type'] AS log_type FROM lines
    WHERE listener = 'fgt' AND f['type'] IN ('traffic', 'utm', 'event') OR listener = 'panos' AND field_count > 0
), seen AS (
    SELECT product, log_type, field_name, count(*) AS filled, count(DISTINCT field_value) AS different
    FROM taken JOIN line_fields USING (listener, line_id) GROUP BY ALL
)
SELECT
    product, log_type, field_name, listed IS NOT NULL AS declared, coalesce(filled, 0) AS populated,
    coalesce(different, 0) AS distinct_values, coalesce(filled, 0) / line_count AS fill_rate
FROM seen
FULL JOIN (SELECT DISTINCT product, log_type, field_name, true AS listed FROM field_catalog)
    USING (product, log_type, field_name)
LEFT JOIN (SELECT product, log_type, count(*) AS line_count FROM taken GROUP BY ALL) USING (product, log_type)
WHERE field_name <> 'FUTURE_USE'
