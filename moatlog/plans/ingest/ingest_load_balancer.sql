-- uses: lines, suffix_rules, places
WITH balanced AS (
    SELECT *, {bits(f['src'])} AS src_bits, {bits(f['dst'])} AS dst_bits FROM lines, suffix_rules WHERE listener = 'adc'
)
SELECT
    line_id, event_time, dataset, priority, f['device_id'] AS serial_number, f['pri'] AS severity,
    f['src'] AS source_ip, {int(f['src_port'])} AS source_port, s.country_iso_code AS source_country,
    f['dst'] AS destination_ip, {int(f['dst_port'])} AS destination_port, d.country_iso_code AS destination_country,
    {int(f['proto'])} AS iana_number, f['policy'] AS rule_name, f['fqdn'] AS dns_name,
    {domain_parts(f['fqdn'])}[2] AS dns_registered_domain, f['resip'] AS resolved_ip
FROM balanced
LEFT JOIN places s ON src_bits BETWEEN s.first_bits AND s.last_bits
LEFT JOIN places d ON dst_bits BETWEEN d.first_bits AND d.last_bits
