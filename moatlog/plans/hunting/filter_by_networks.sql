-- uses: sessions
WITH watched AS (
    SELECT left({bits(base)}, 2 + size) AS start
    FROM (VALUES
        ('198.18.0.0', 18), ('198.18.32.0', 20), ('244.0.0.0', 7), ('10.0.2.11', 32), ('100.64.0.0', 10),
        ('3fff::', 24), ('fd00::', 64)
    ) AS blocks(base, size)
), listed AS (
    SELECT address FROM session_addresses JOIN watched ON starts_with(bits, start)
), flagged AS (
    SELECT
        log_id, ts, srcip, dstip,
        EXISTS (FROM listed WHERE address = srcip) AS source_listed,
        EXISTS (FROM listed WHERE address = dstip) AS destination_listed
    FROM fw_traffic
)
SELECT * FROM flagged WHERE source_listed OR destination_listed
