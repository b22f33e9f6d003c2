-- uses: firewall_lines
SELECT
    line_id, event_time, f['logid'] AS event_code, f['sessionid'] AS session_id,
    source_ip, {int(f['srcport'])} AS source_port, f['transip'] AS source_nat_ip,
    {int(f['transport'])} AS source_nat_port,
    {present([f['user'], f['unauthuser']])} AS source_users,
    destination_ip, {int(f['dstport'])} AS destination_port,
    f['tranip'] AS destination_nat_ip, {int(f['tranport'])} AS destination_nat_port,
    f['srcintf'] AS ingress_interface, f['dstintf'] AS egress_interface,
    direction, f['service'] AS protocol, f['app'] AS application,
    nullif(concat(lower(keyword), '/', destination_port), '/') AS transport_port,
    TRY_CAST(CAST({int(f['sentbyte'])} AS HUGEINT) + {int(f['rcvdbyte'])} AS BIGINT) AS network_bytes,
    TRY_CAST(CAST({int(f['sentpkt'])} AS HUGEINT) + {int(f['rcvdpkt'])} AS BIGINT) AS network_packets,
    {nanos(f['duration'])} AS duration_ns, {int(f['crscore'])} AS risk_score,
    concat(f['policyid'], ' - ', f['policyname']) AS rule_label,
    {present([
        f['srcip'], f['dstip'], f['transip'], f['tranip'], f['srcremote'], f['tunneldstip'], f['tunnelsrcip'],
        f['vipincomingip']
    ])} AS related_ips
FROM firewall_lines LEFT JOIN ip_protocols ON proto = {int(f['proto'])}
WHERE listener = 'fgt' AND f['type'] = 'traffic'
