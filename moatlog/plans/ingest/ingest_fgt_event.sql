-- uses: lines
SELECT
    line_id, event_time, f['logid'] AS event_code, f['subtype'] AS subtype, f['action'] AS action,
    f['user'] AS user_name, f['group'] AS user_group,
    coalesce(f['srcip'], CASE f['subtype'] WHEN 'vpn' THEN f['remip'] END) AS source_ip,
    {int(f['srcport'])} AS source_port, f['saddr'] AS source_address,
    coalesce(f['srcmac'], f['source_mac']) AS source_mac, {int(f['sentbyte'])} AS source_bytes,
    f['dstip'] AS destination_ip, {int(f['dstport'])} AS destination_port,
    coalesce(f['daddr'], f['dst_host']) AS destination_address, {int(f['rcvdbyte'])} AS destination_bytes,
    coalesce(lower(keyword), '') || '/' || f['dstport'] AS transport_port,
    {nanos(coalesce(f['duration'], f['sess_duration']))} AS duration_ns,
    coalesce(f['filename'], f['file']) AS file_name, {int(f['filesize'])} AS file_size, {items(f['seq'])} AS seq_list
FROM lines LEFT JOIN ip_protocols ON proto = {int(f['proto'])}
WHERE listener = 'fgt' AND f['type'] = 'event'
