-- uses: firewall_lines
WITH added AS (
    SELECT left({bits('203.0.113.0')}, 2 + 24) AS ipv4, left({bits('3fff:1::')}, 2 + 32) AS ipv6,
        {bits('10.0.0.1')} AS any_inside
), moved AS (
    SELECT *, list_transform(both_bits, lambda own: if(own ^@ ipv4 OR own ^@ ipv6, any_inside, own)) AS declared_bits
    FROM firewall_lines, added
)
SELECT
    listener, line_id, dataset, event_time, {day(event_time)} AS event_date, received_at, message,
    direction AS direction_before,
    if(event_date BETWEEN DATE '2024-01-29' AND DATE '2024-02-04', {direction(declared_bits)}, direction) AS direction
FROM moved
