SELECT
    srcip AS host_ip,
    arg_max(srcname, (ts, log_id)) AS host_name, arg_max(mastersrcmac, (ts, log_id)) AS host_mac,
    arg_max(osname, (ts, log_id)) AS os_name, arg_max(srcswversion, (ts, log_id)) AS os_version,
    arg_max(srcfamily, (ts, log_id)) AS os_family, arg_max(devtype, (ts, log_id)) AS host_type,
    arg_max(srchwvendor, (ts, log_id)) AS host_vendor, arg_max(srcuser, (ts, log_id)) AS user_name,
    arg_max(srcgroup, (ts, log_id)) AS user_group, min(ts) AS first_seen, max(ts) AS last_seen
FROM fw_traffic WHERE srcip IS NOT NULL GROUP BY ALL
