-- Text as a 64-bit integer, else null.
CASE WHEN regexp_full_match($1, '-?[0-9]+') THEN TRY_CAST($1 AS BIGINT) END
