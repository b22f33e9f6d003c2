-- uses: lines, suffix_rules
WITH found AS (
    SELECT *, {found_address(f['srcip'])} AS source_ip, {found_address(f['dstip'])} AS destination_ip
    FROM lines, suffix_rules WHERE listener = 'agent'
)
SELECT
    line_id, event_time, dataset, coalesce(f['devname'], f['emshostname']) AS observer_hostname,
    f['fctver'] AS agent_version, f['deviceip'] AS host_ip, f['hostname'] AS host_name, f['os'] AS host_os,
    f['user'] AS user_name,
    f['srcip'] AS source_address, source_ip, {int(f['srcport'])} AS source_port, {int(f['sentbyte'])} AS source_bytes,
    f['dstip'] AS destination_address, destination_ip, {int(f['dstport'])} AS destination_port,
    {int(f['rcvdbyte'])} AS destination_bytes, f['remotename'] AS destination_domain,
    {domain_parts(f['remotename'])}[2] AS registered_domain, f['direction'] AS direction,
    coalesce(f['processname'], f['srcname']) AS process_executable,
    f['vulnid'] AS vulnerability_id, f['vulnseverity'] AS vulnerability_severity,
    f['vulnname'] AS vulnerability_description,
    {present([source_ip, destination_ip, f['deviceip']])} AS related_ips
FROM found
