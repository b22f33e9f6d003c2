-- uses: firewall_lines
SELECT
    line_id, event_time, f['type'] AS log_type, f['subtype'] AS subtype, f['action'] AS action,
    source_ip, {int(f['sport'])} AS source_port, f['natsrc'] AS source_nat_ip, {int(f['natsport'])} AS source_nat_port,
    f['srcuser'] AS source_user, {int(f['bytes_sent'])} AS source_bytes,
    destination_ip, {int(f['dport'])} AS destination_port,
    f['natdst'] AS destination_nat_ip, {int(f['natdport'])} AS destination_nat_port,
    {int(f['bytes_received'])} AS destination_bytes,
    {int(f['bytes'])} AS network_bytes, {int(f['packets'])} AS network_packets,
    f['from'] AS ingress_zone, f['to'] AS egress_zone, direction, f['app'] AS application,
    lower(f['proto']) AS transport, iana_number,
    nullif(concat(lower(f['proto']), '/', destination_port), '/') AS transport_port,
    {nanos(f['elapsed'])} AS duration_ns, f['rule'] AS rule_name, f['sessionid'] AS session_id,
    CASE WHEN f['subtype'] IN ('file', 'virus', 'wildfire-virus', 'wildfire') THEN f['misc'] END AS file_name,
    f['filedigest'] AS file_sha256, CASE f['subtype'] WHEN 'url' THEN f['misc'] END AS url_original,
    {items(f['characteristic_of_app'])} AS app_traits
FROM firewall_lines
LEFT JOIN (SELECT lower(keyword) AS name, min(proto) AS iana_number FROM ip_protocols GROUP BY ALL)
    ON name = lower(f['proto'])
WHERE listener = 'panos'
