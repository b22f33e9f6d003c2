-- uses: sessions, address_places
WITH chosen AS (
    SELECT
        log_id,
        CASE WHEN {locality(src_nat_bits)} <> 'private' THEN transip WHEN {locality(src_bits)} = 'public'
            THEN srcip END AS src,
        CASE WHEN {locality(dst_nat_bits)} <> 'private' THEN tranip WHEN {locality(dst_bits)} = 'public'
            THEN dstip END AS dst
    FROM sessions
)
SELECT
    log_id,
    src AS source_located_ip, s.country_name AS source_country, s.city AS source_city,
    s.lat AS source_lat, s.lon AS source_lon, s.as_org AS source_as_org,
    dst AS destination_located_ip, d.country_name AS destination_country, d.city AS destination_city,
    d.lat AS destination_lat, d.lon AS destination_lon, d.as_org AS destination_as_org
FROM chosen LEFT JOIN address_places s ON s.address = src LEFT JOIN address_places d ON d.address = dst
