-- Both firewalls' lines with the two addresses that their stored events have, those of system events included.
-- uses: firewall_lines
SELECT * REPLACE (
    CASE dataset
        WHEN 'fgt.event' THEN coalesce(f['srcip'], CASE f['subtype'] WHEN 'vpn' THEN f['remip'] END) ELSE source_ip
    END AS source_ip,
    CASE dataset WHEN 'fgt.event' THEN f['dstip'] ELSE destination_ip END AS destination_ip
)
FROM firewall_lines
