-- uses: firewall_lines
SELECT
    listener, hostname, CASE listener WHEN 'panos' THEN f['device_name'] END AS device_name,
    f[CASE listener WHEN 'panos' THEN 'vsys' ELSE 'vd' END] AS virtual_domain,
    f['type'] AS log_type, f['subtype'] AS subtype, CASE listener WHEN 'fgt' THEN f['policytype'] END AS policytype,
    CASE dataset WHEN 'fgt.traffic' THEN f['logid'] END AS logid, direction, count(*) AS hits
FROM firewall_lines GROUP BY ALL
