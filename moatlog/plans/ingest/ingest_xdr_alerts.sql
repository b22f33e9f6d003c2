-- uses: lines
SELECT
    line_id, event_time, hostname, f['deviceEventClassId'] AS class_id, f['name'] AS alert_name,
    f['severity'] AS severity, f['src'] AS source_ip, {int(f['spt'])} AS source_port, f['shost'] AS host_name,
    f['suser'] AS user_name, f['filePath'] AS file_path, f['fileHash'] AS file_sha256, f['mitreTactic'] AS tactic,
    f['act'] AS action
FROM lines WHERE listener = 'xdr'
