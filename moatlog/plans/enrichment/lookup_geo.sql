-- uses: address_places
SELECT
    log_id,
    s.country_iso_code AS source_country, s.city AS source_city, s.asn AS source_asn,
    sn.country_iso_code AS source_nat_country, sn.city AS source_nat_city, sn.asn AS source_nat_asn,
    d.country_iso_code AS destination_country, d.city AS destination_city, d.asn AS destination_asn,
    dn.country_iso_code AS destination_nat_country, dn.city AS destination_nat_city, dn.asn AS destination_nat_asn
FROM fw_traffic
LEFT JOIN address_places s ON s.address = srcip
LEFT JOIN address_places sn ON sn.address = transip
LEFT JOIN address_places d ON d.address = dstip
LEFT JOIN address_places dn ON dn.address = tranip
