-- An address as '4:' or '6:' followed by its bits; null if it is not valid.
CASE
    WHEN NOT {is_address($1)} THEN NULL
    ELSE list_transform(
        [list_transform(string_split($1, '::'), lambda half: array_to_string(list_transform(
            string_split(half, ':'),
            lambda piece: CASE
                WHEN piece = '' THEN ''
                WHEN contains(piece, '.') THEN array_to_string(
                    list_transform(string_split(piece, '.'), lambda octet: lpad(bin(TRY_CAST(octet AS INT)), 8, '0')),
                    ''
                )
                ELSE lpad(bin(TRY_CAST('0x' || piece AS INT)), 16, '0')
            END
        ), ''))],
        lambda halves: CASE
            WHEN contains($1, ':')
                THEN '6:' || halves[1] || lpad(coalesce(halves[2], ''), CAST(128 - length(halves[1]) AS INT), '0')
            ELSE '4:' || halves[1]
        END
    )[1]
END
