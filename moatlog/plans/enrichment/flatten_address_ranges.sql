-- Addresses are numbers of 128 bits here. Each stretch between two ends of blocks is looked up by its first address.
-- uses: sessions
WITH RECURSIVE given AS (
    SELECT *, {bits(split_part(cidr, '/', 1))} AS base, TRY_CAST(split_part(cidr, '/', 2) AS INT) AS size
    FROM (SELECT * FROM geo_ranges UNION ALL BY NAME SELECT * FROM assets) WHERE regexp_full_match(cidr, '[^/]*/\d+')
), padded AS (
    SELECT *, CAST(length(base) AS INT) - 2 AS width, rpad(base[3:size + 2], width, '0') AS lowest,
        rpad(base[3:size + 2], width, '1') AS highest
    FROM given WHERE size <= length(base) - 2
), blocks AS (
    SELECT *, {number(lowest)} AS low, {number(highest)} AS high FROM padded
), points AS (
    SELECT width, low AS point FROM blocks
    UNION SELECT width, high + CAST(1 AS UHUGEINT) FROM blocks WHERE contains(highest, '0')
), stretches AS (
    SELECT
        p.width, point, max(high) AS reach,
        CASE WHEN count(low) > 0 THEN struct_pack(
            country_iso_code := max(country_iso_code), city := max(city), asn := max(asn),
            asset_role := last(asset_role ORDER BY size, asset_id) FILTER (asset_id IS NOT NULL),
            critical := last(critical ORDER BY size, asset_id) FILTER (asset_id IS NOT NULL)
        ) END AS context
    FROM points p LEFT JOIN blocks b ON b.width = p.width AND point BETWEEN low AND high GROUP BY p.width, point
), changes AS (
    SELECT *, max(reach) OVER (PARTITION BY width) AS top FROM stretches
    QUALIFY context IS DISTINCT FROM lag(context) OVER (PARTITION BY width ORDER BY point)
), runs AS (
    SELECT width, context, point AS low,
        coalesce(lead(point) OVER (PARTITION BY width ORDER BY point) - CAST(1 AS UHUGEINT), top) AS high
    FROM changes QUALIFY context IS NOT NULL
), masks AS (
    SELECT list({number(repeat('1', free))} ORDER BY free) AS masks FROM range(129) sizes(free)
), pieces AS (
    -- Each step takes the largest block that begins at the next address and fits.
    SELECT width, low, high, low AS next, CAST(NULL AS UHUGEINT) AS start, 0 AS free FROM runs
    UNION ALL
    SELECT width, low, high,
        CASE WHEN (next | fitting[-1]) < high THEN (next | fitting[-1]) + CAST(1 AS UHUGEINT) END,
        next, len(fitting) - 1
    FROM (
        SELECT *, list_filter(masks, lambda mask: (next & mask) = masks[1] AND (next | mask) <= high) AS fitting
        FROM pieces, masks WHERE next IS NOT NULL
    )
), covers AS (
    SELECT width, low, list(lower(lpad(hex(start), width // 4, '0')) || '/' || (width - free) ORDER BY start) AS blocks
    FROM pieces WHERE start IS NOT NULL GROUP BY ALL
), ends AS (
    SELECT length(address) - 2 AS width, {number(address[3:])} AS point, side, count(*) AS logs
    FROM (SELECT unnest([src_bits, dst_bits]) AS address, unnest([1, 2]) AS side FROM sessions) GROUP BY ALL
), hits AS (
    SELECT r.width, low, sum(logs) FILTER (side = 1) AS sources, sum(logs) FILTER (side = 2) AS destinations
    FROM runs r JOIN ends e ON e.width = r.width AND point BETWEEN low AND high GROUP BY ALL
)
SELECT
    CASE width WHEN 32 THEN 4 ELSE 6 END AS ip_version,
    lower(lpad(hex(low), width // 4, '0')) AS first_address, lower(lpad(hex(high), width // 4, '0')) AS last_address,
    covers.blocks, context.*,
    CAST(coalesce(sources, 0) AS BIGINT) AS source_sessions,
    CAST(coalesce(destinations, 0) AS BIGINT) AS destination_sessions
FROM runs JOIN covers USING (width, low) LEFT JOIN hits USING (width, low)
