-- uses: declared_fields
SELECT
    log_type, field_name, arg_max(declared_type, recency) AS field_type,
    arg_min(fw_version, recency) AS first_version, arg_max(fw_version, recency) AS last_version,
    count(DISTINCT declared_type) > 1 AS type_conflict
FROM declared_fields GROUP BY ALL
