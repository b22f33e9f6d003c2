-- Location blocks. An address lies in one if its bits are between first_bits and last_bits.
SELECT *, first_bits || '2' AS last_bits
FROM (
    SELECT *, left({bits(split_part(cidr, '/', 1))}, 2 + CAST(split_part(cidr, '/', 2) AS INT)) AS first_bits
    FROM geo_ranges
)
