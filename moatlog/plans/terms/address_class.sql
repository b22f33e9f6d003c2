-- The class of an address given as bits.
CASE
    WHEN regexp_matches($1, '^(4:(00001010|101011000001|1100000010101000)|6:1111110)') THEN 'private'
    WHEN regexp_matches($1, '^(4:01111111|6:0{127}1)') THEN 'loopback'
    WHEN regexp_matches($1, '^(4:1010100111111110|6:1111111010)') THEN 'link_local'
    WHEN regexp_matches($1, '^(4:1110|6:1{8})') THEN 'multicast'
    WHEN regexp_matches($1, '^4:0110010001') THEN 'carrier_nat'
    WHEN regexp_matches($1, '^4:(110{20}.0|110001100011001101100100|110010110000000001110001)')
        OR regexp_matches($1, '^6:00100000000000010000110110111000') THEN 'documentation'
    WHEN regexp_matches($1, '^(4:1111|6:00100000000000010{7}|6:01)') THEN 'reserved'
    WHEN regexp_matches($1, '^6:0{7}10{56}') THEN 'discard'
    WHEN regexp_matches($1, '^6:0010000000000010') THEN '6to4_tunnel'
    WHEN regexp_matches($1, '^6:0{80}1{16}') THEN 'ipv4_mapped'
    WHEN regexp_matches($1, '^6:0{128}') THEN 'unspecified'
    WHEN regexp_matches($1, '^6:0{64}1{16}0{16}') THEN 'ipv4_translated'
    WHEN $1 IS NOT NULL THEN 'public'
END
