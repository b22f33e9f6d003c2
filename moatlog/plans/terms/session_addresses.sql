-- Every address in the session logs, with its bits.
SELECT address, {bits(address)} AS bits
FROM (SELECT DISTINCT unnest([srcip, dstip, transip, tranip]) AS address FROM fw_traffic)
