-- Up to 128 binary digits as a number.
CAST(CAST(lpad($1, 128, '0') AS BIT) AS UHUGEINT)
