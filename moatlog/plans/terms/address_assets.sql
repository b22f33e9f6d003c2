-- The asset of every session address that has one.
-- uses: session_addresses
WITH blocks AS (
    SELECT *, {bits(split_part(cidr, '/', 1))} AS base, TRY_CAST(split_part(cidr, '/', 2) AS INT) AS size
    FROM assets WHERE regexp_full_match(cidr, '[^/]*/\d+')
)
SELECT address, asset_role, critical
FROM session_addresses JOIN blocks ON size <= length(base) - 2 AND starts_with(bits, left(base, size + 2))
QUALIFY row_number() OVER (PARTITION BY address ORDER BY size DESC, asset_id DESC) = 1
