-- uses: lines
SELECT
    line_id, event_time, hostname, f['cat'] AS category,
    f['src_ip'] AS source_ip, {int(f['src_port'])} AS source_port,
    f['dst'] AS destination_ip, {int(f['dst_port'])} AS destination_port,
    f['http_host'] AS url_domain, f['http_url'] AS url_original, f['http_method'] AS method,
    {int(f['http_retcode'])} AS status_code, {int(f['http_request_bytes'])} AS request_bytes,
    {int(f['http_response_bytes'])} AS response_bytes, {int(f['http_response_time'])} AS response_duration,
    f['proto'] AS transport, f['service'] AS protocol, f['user_name'] AS user_name, user_agent,
    f['cipher_suite'] AS tls_cipher, f['policy'] AS rule_name, f['log_id'] AS event_code,
    f['device_id'] AS serial_number,
    (SELECT arg_min(label, r.priority) FROM agent_rules r WHERE kind = 'browser'
        AND regexp_matches(user_agent, regex)) AS browser
FROM (SELECT *, f['http_agent'] AS user_agent FROM lines WHERE listener = 'waf_cloud')
