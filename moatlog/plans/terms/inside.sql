-- Whether an address given as bits is inside.
{address_class($1)} IN ('private', 'loopback', 'link_local', 'multicast', 'carrier_nat')
