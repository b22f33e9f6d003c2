-- uses: firewall_lines
SELECT
    unnest(['store', 'bulk']) AS sink, line_id, unnest([dataset, 'logs-' || lower(dataset) || '-default']) AS target,
    event_time, hostname, f['device_name'] AS device_name, f['vsys'] AS vsys, f['type'] AS log_type,
    f['subtype'] AS subtype, direction
FROM firewall_lines WHERE listener = 'panos'
