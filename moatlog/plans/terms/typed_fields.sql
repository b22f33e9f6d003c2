-- The key/value firewall's fields under their declared types.
-- uses: lines, line_fields, declared_fields
WITH typed AS (
    SELECT line_id, field_name, field_value, coalesce(newest, 'string') AS field_type
    FROM (SELECT listener, line_id, f['type'] AS log_type FROM lines)
    JOIN line_fields USING (listener, line_id)
    LEFT JOIN (SELECT log_type, field_name, arg_max(declared_type, recency) AS newest FROM declared_fields GROUP BY ALL)
        USING (log_type, field_name)
    WHERE listener = 'fgt' AND log_type IN ('traffic', 'utm', 'event')
), converted AS (
    SELECT
        line_id, field_name, field_type,
        CASE field_type WHEN 'string' THEN field_value END AS string_value,
        CASE field_type WHEN 'long' THEN {int(field_value)} END AS long_value,
        CASE WHEN field_type = 'ip' AND {is_address(field_value)} THEN field_value END AS ip_value
    FROM typed
)
SELECT *, string_value IS NULL AND long_value IS NULL AND ip_value IS NULL AS malformed FROM converted
