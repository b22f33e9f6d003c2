-- uses: line_fields
SELECT
    line_id, field_name,
    max(field_value) FILTER (field_name = 'type') OVER (PARTITION BY line_id) AS log_type, field_value
FROM line_fields WHERE listener = 'panos'
