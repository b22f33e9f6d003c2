-- A sum that is 0 without values.
CAST(coalesce(sum($1), 0) AS BIGINT)
