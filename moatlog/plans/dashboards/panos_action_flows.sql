-- uses: firewall_lines
SELECT direction, stage, nodes[stage] AS from_node, nodes[stage + 1] AS to_node, count(*) AS sessions
FROM (
    SELECT direction, unnest([1, 2]) AS stage, [f['subtype'], f['action'], f['session_end_reason']] AS nodes
    FROM firewall_lines WHERE dataset = 'panos.TRAFFIC'
)
GROUP BY ALL
