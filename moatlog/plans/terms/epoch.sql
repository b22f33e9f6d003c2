-- Text that counts seconds since 1970 as an instant.
CASE WHEN regexp_full_match($1, '[0-9]{1,10}') THEN to_timestamp(TRY_CAST($1 AS BIGINT)) END
