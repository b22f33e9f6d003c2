-- The IPv4 locality of an address given as bits.
CASE
    WHEN $1 LIKE '4:%' AND {address_class($1)} IN ('private', 'loopback', 'link_local', 'multicast')
        THEN replace({address_class($1)}, '_', '-')
    WHEN $1 IS NOT NULL THEN 'public'
END
