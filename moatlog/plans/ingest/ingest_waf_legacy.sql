-- uses: lines
SELECT
    line_id, event_time, f['type'] AS log_type, f['log_id'] AS event_code, {int(f['msg_id'])} AS event_sequence,
    f['action'] AS action, nullif(f['src'], 'N/A') AS source_ip, {int(f['src_port'])} AS source_port,
    nullif(f['dst'], 'N/A') AS destination_ip, f['policy'] AS ruleset, f['http_host'] AS url_domain,
    f['http_url'] AS url_path, f['http_method'] AS method, {int(f['http_retcode'])} AS status_code,
    f['user'] AS user_name,
    attack['signature_id'] AS rule_id, attack['main_type'] AS rule_category, attack['sub_type'] AS rule_name,
    coalesce(attack['signature_subclass'], attack['msg']) AS rule_description, label AS attack_description,
    coalesce(attack['signature_id'], f['signature_cve_id']) AS vulnerability_id,
    f['threat_level'] AS vulnerability_severity
FROM (SELECT *, CASE f['type'] WHEN 'attack' THEN f END AS attack FROM lines WHERE listener = 'waf_kv')
LEFT JOIN code_labels ON code_set = 'waf_attack' AND code = attack['log_id']
