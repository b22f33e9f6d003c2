-- uses: lines, suffix_rules, places
WITH requests AS (SELECT *, {bits(f['src'])} AS bits FROM lines, suffix_rules WHERE listener = 'waf_json')
SELECT
    line_id, event_time, dataset,
    f['src'] AS source_ip, {int(f['src_port'])} AS source_port,
    f['dst'] AS destination_ip, {int(f['dst_port'])} AS destination_port,
    f['http_host'] AS url_domain, f['http_url'] AS url_original, f['http_method'] AS method,
    {int(f['http_retcode'])} AS status_code, {int(f['http_request_bytes'])} AS request_bytes,
    {int(f['http_response_bytes'])} AS response_bytes, {int(f['http_response_time'])} AS response_duration,
    f['proto'] AS transport, f['service'] AS protocol, f['user_name'] AS user_name, f['http_agent'] AS user_agent,
    f['cipher_suite'] AS tls_cipher, f['policy'] AS rule_name, f['log_id'] AS event_code,
    f['device_id'] AS serial_number,
    {domain_parts(f['http_host'])}[2] AS registered_domain, country_iso_code AS source_country
FROM requests LEFT JOIN places ON bits BETWEEN first_bits AND last_bits
