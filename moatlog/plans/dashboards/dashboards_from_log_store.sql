-- uses: firewall_lines
WITH with_ends AS (
    SELECT * REPLACE (
        CASE dataset
            WHEN 'fgt.event' THEN coalesce(f['srcip'], CASE f['subtype'] WHEN 'vpn' THEN f['remip'] END) ELSE source_ip
        END AS source_ip,
        CASE dataset WHEN 'fgt.event' THEN f['dstip'] ELSE destination_ip END AS destination_ip
    )
    FROM firewall_lines
), selected AS (
    SELECT listener, f['type'] AS log_type, direction, destination_ip,
        CASE dataset
            WHEN 'fgt.traffic' THEN TRY_CAST(CAST({int(f['sentbyte'])} AS HUGEINT) + {int(f['rcvdbyte'])} AS BIGINT)
            WHEN 'panos.TRAFFIC' THEN {int(f['bytes'])}
        END AS bytes,
        unnest(['total', 'timeline', 'hostname', 'subtype', 'action', 'source', 'destination']) AS panel,
        unnest([
            NULL, strftime(timezone('UTC', event_time), '%Y-%m-%d %H'), hostname, f['subtype'], f['action'],
            source_ip, destination_ip
        ]) AS item
    FROM with_ends, (SELECT max(received_at) AS latest FROM firewall_lines)
    WHERE epoch_us(latest) - epoch_us(event_time) BETWEEN 0 AND 86400000000
        AND CASE listener WHEN 'fgt' THEN f['vd'] ELSE f['vsys'] END IN ('root', 'dmz', 'vsys1')
        AND f['type'] IN ('traffic', 'utm', 'event', 'TRAFFIC', 'THREAT')
)
SELECT listener, log_type, direction, panel, item, count(*) AS hits, count(DISTINCT destination_ip) AS destinations,
    TRY_CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM selected GROUP BY ALL
