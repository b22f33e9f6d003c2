-- uses: line_fields, suffix_rules
SELECT
    line_id, field_name, field_value AS host_name,
    parts[1] AS top_level_domain, parts[2] AS registered_domain, parts[3] AS subdomain
FROM (
    SELECT *, {domain_parts(field_value)} AS parts
    FROM line_fields, suffix_rules WHERE listener = 'fgt' AND field_name IN ('qname', 'hostname', 'sni')
)
