-- uses: lines
SELECT
    line_id, event_time, coalesce(f['device_id'], f['devid']) AS serial_number, f['logid'] AS event_code,
    f['action'] AS action,
    coalesce(nullif(f['srcip'], 'N/A'), nullif(f['cip'], 'N/A')) AS source_ip,
    {int(coalesce(f['srcport'], f['cport']))} AS source_port,
    coalesce(f['unauthuser'], f['susr'], f['suser']) AS source_user,
    coalesce(nullif(f['sip'], 'N/A'), nullif(f['dstip'], 'N/A')) AS destination_ip,
    {int(coalesce(f['sport'], f['dstport']))} AS destination_port,
    f['fname'] AS file_name, f['ftype'] AS file_extension, {int(f['sizebin'])} AS file_size,
    f['md5'] AS file_md5, f['sha256'] AS file_sha256,
    {epoch(coalesce(f['stime'], f['scanstart']))} AS scan_start,
    {epoch(coalesce(f['etime'], f['scanend'], f['scaned']))} AS scan_end
FROM lines WHERE listener = 'sandbox'
