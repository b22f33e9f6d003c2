-- The direction of a list of two addresses given as bits.
CASE CAST(list_transform($1, lambda end_bits: {inside(end_bits)}) AS VARCHAR)
    WHEN '[true, true]' THEN 'internal'
    WHEN '[true, false]' THEN 'outbound'
    WHEN '[false, true]' THEN 'inbound'
    WHEN '[false, false]' THEN 'external'
END
