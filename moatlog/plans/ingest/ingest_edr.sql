-- uses: lines
WITH dated AS (
    SELECT *, list_transform([f['FirstSeen'], f['LastSeen']], lambda seen: CASE
        WHEN regexp_full_match(seen, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)') THEN TRY_CAST(seen AS TIMESTAMPTZ)
        WHEN regexp_full_match(seen, '\d\d-\w{3}-\d{4}, \d\d:\d\d:\d\d')
            THEN timezone('UTC', try_strptime(seen, '%d-%b-%Y, %H:%M:%S'))
    END) AS times
    FROM lines WHERE listener = 'edr'
)
SELECT
    line_id, event_time, dataset,
    {found_address(f['SourceIP'])} AS source_ip, {found_address(f['Destination'])} AS destination_ip,
    f['DeviceName'] AS host_name, f['Users'] AS user_name, f['OperatingSystem'] AS os_name,
    f['ProcessName'] AS process_name, f['ProcessPath'] AS process_executable, f['ProcessHash'] AS process_md5,
    f['Organization'] AS organization, f['OrganizationID'] AS organization_id, {int(f['Count'])} AS hit_count,
    {items(f['RulesList'])} AS rules, {items(f['MACAddress'])} AS macs, {items(f['MITREtechniques'])} AS techniques,
    times[1] AS first_seen, times[2] AS last_seen
FROM dated
