-- uses: firewall_lines, suffix_rules
SELECT
    line_id, event_time, f['subtype'] AS subtype, f['action'] AS action,
    source_ip, {int(coalesce(f['srcport'], f['src_port'], f['locport']))} AS source_port,
    destination_ip, {int(coalesce(f['dstport'], f['dst_port'], f['remport']))} AS destination_port,
    coalesce(f['srcintf'], f['src_int']) AS ingress_interface, coalesce(f['dstintf'], f['dst_int']) AS egress_interface,
    direction, lower(keyword) AS transport, coalesce(f['service'], f['voip_proto']) AS protocol,
    coalesce(f['policyid'], f['policy_id']) AS rule_id, coalesce(f['sessionid'], f['session_id']) AS session_id,
    {int(f['crscore'])} AS risk_score,
    f['qname'] AS dns_name, f['qtype'] AS dns_type, {domain_parts(f['qname'])}[2] AS dns_registered_domain,
    {items(f['ipaddr'])} AS resolved_ips,
    coalesce(f['sni'], f['scertcname']) AS tls_server_name, f['tlsver'] AS tls_version,
    f['filename'] AS file_name, {int(f['filesize'])} AS file_size, f['filehash'] AS file_sha1, f['url'] AS url_original,
    {present(list_concat(
        [f['srcip'], f['dstip'], f['botnetip']],
        list_transform(string_split(f['ipaddr'], ','), lambda answer: trim(answer, ' ')),
        [f['locip'], f['remip'], f['trueclntip']]
    ))} AS related_ips
FROM firewall_lines LEFT JOIN ip_protocols ON proto = {int(f['proto'])}, suffix_rules
WHERE listener = 'fgt' AND f['type'] = 'utm'
