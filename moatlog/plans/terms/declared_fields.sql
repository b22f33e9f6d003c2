-- The key/value firewall's catalogue rows, with their type and how new they are.
SELECT
    log_type, field_name, fw_version,
    CASE lower(data_type) WHEN 'ip' THEN 'ip' WHEN 'number' THEN 'long' ELSE 'string' END AS declared_type,
    [CAST(split_part(fw_version, '.', 1) AS BIGINT), CAST(split_part(fw_version, '.', 2) AS BIGINT), ordinal] AS recency
FROM field_catalog WHERE product = 'fgt'
