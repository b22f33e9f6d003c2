-- uses: sessions
-- The other views replace each address by a private or a public one, and take the usual direction.
WITH viewed AS (
    SELECT
        *,
        list_transform([src_bits, dst_bits], lambda bits:
            CASE WHEN bits LIKE '4:110010110000000001110001%' THEN '4:00001010' ELSE bits END) AS site_view,
        list_transform([src_bits, dst_bits], lambda bits: CASE
            WHEN regexp_matches(bits, '^(4:1110{21}|6:1111111100000010)') THEN bits
            WHEN {address_class(bits)} IN ('multicast', 'carrier_nat') THEN '4:00000001'
            ELSE bits
        END) AS named_view
    FROM sessions
)
SELECT
    log_id, direction, {direction(site_view)} AS site_direction, {direction(named_view)} AS named_direction,
    {locality(src_bits)} AS source_locality, {locality(dst_bits)} AS destination_locality,
    CASE {locality(src_nat_bits)} = 'private' WHEN true THEN 'private' WHEN false
        THEN 'public' END AS source_nat_locality,
    CASE {locality(dst_nat_bits)} = 'private' WHEN true THEN 'private' WHEN false
        THEN 'public' END AS destination_nat_locality
FROM viewed
