-- The UTC date of an instant.
CAST(make_timestamp(epoch_us($1)) AS DATE)
