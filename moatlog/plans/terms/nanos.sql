-- Text that counts seconds as nanoseconds; null beyond 64 bits.
TRY_CAST(CAST({int($1)} AS HUGEINT) * 1000000000 AS BIGINT)
