-- uses: firewall_lines
WITH logs AS (
    SELECT *, {int(f['proto'])} AS protocol, [{int(f['srcport'])}, {int(f['dstport'])}] AS ports
    FROM firewall_lines WHERE dataset = 'fgt.traffic'
    UNION ALL
    SELECT *, map(['tcp', 'udp', 'sctp'], [6, 17, 132])[lower(f['proto'])], [{int(f['sport'])}, {int(f['dport'])}]
    FROM firewall_lines WHERE dataset = 'panos.TRAFFIC'
), flows AS (
    SELECT
        listener, line_id, epoch_us(event_time) AS instant, f['action'] AS action, protocol,
        list_sort([both_bits[1] || ' ' || ports[1], both_bits[2] || ' ' || ports[2]]) AS endpoints
    FROM logs WHERE direction IS NOT NULL AND ports[1] BETWEEN 0 AND 65535 AND ports[2] BETWEEN 0 AND 65535
)
SELECT
    a.line_id AS fgt_line_id, b.line_id AS panos_line_id, (b.instant - a.instant) / 1e6 AS offset_seconds,
    a.action AS fgt_action, b.action AS panos_action
FROM flows a JOIN flows b USING (protocol, endpoints)
WHERE a.listener = 'fgt' AND b.listener = 'panos' AND abs(offset_seconds) <= 60
QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY abs(offset_seconds), b.line_id) = 1
