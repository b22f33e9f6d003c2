-- uses: line_fields
SELECT line_id, field_name, field_value FROM line_fields WHERE listener = 'fgt'
