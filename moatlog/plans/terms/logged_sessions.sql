-- Both firewalls' traffic lines as session logs.
-- uses: lines
SELECT
    listener, line_id AS log_id, event_time AS ts, received_at, f['tz'] AS tz, f['devname'] AS devname, f['vd'] AS vd,
    f['logid'] AS logid, f['subtype'] AS subtype, f['policytype'] AS policytype, {int(f['policyid'])} AS policyid,
    f['policyname'] AS policyname, {int(f['sessionid'])} AS sessionid, f['srcip'] AS srcip,
    {int(f['srcport'])} AS srcport, f['srcintf'] AS srcintf, f['dstip'] AS dstip, {int(f['dstport'])} AS dstport,
    f['dstintf'] AS dstintf, f['transip'] AS transip, {int(f['transport'])} AS transport, f['tranip'] AS tranip,
    {int(f['tranport'])} AS tranport, {int(f['proto'])} AS proto, f['service'] AS service, f['app'] AS app,
    f['appcat'] AS appcat, f['action'] AS action, f['utmaction'] AS utmaction, f['user'] AS srcuser,
    f['unauthuser'] AS unauthuser, f['group'] AS srcgroup, f['dstuser'] AS dstuser, f['srcname'] AS srcname,
    f['mastersrcmac'] AS mastersrcmac, f['osname'] AS osname, f['srcswversion'] AS srcswversion,
    f['srcfamily'] AS srcfamily, f['devtype'] AS devtype, f['srchwvendor'] AS srchwvendor,
    f['dsthwvendor'] AS dsthwvendor, f['srcinetsvc'] AS srcinetsvc, f['dstinetsvc'] AS dstinetsvc,
    {int(f['srcreputation'])} AS srcreputation, {int(f['dstreputation'])} AS dstreputation,
    {int(f['crscore'])} AS crscore, f['crlevel'] AS crlevel, {int(f['duration'])} AS duration,
    {int(f['sentbyte'])} AS sentbyte, {int(f['rcvdbyte'])} AS rcvdbyte, {int(f['sentpkt'])} AS sentpkt,
    {int(f['rcvdpkt'])} AS rcvdpkt, {int(f['countapp'])} AS countapp, {int(f['countweb'])} AS countweb,
    {int(f['countips'])} AS countips, {int(f['countav'])} AS countav, {int(f['countssl'])} AS countssl,
    {int(f['countcifs'])} AS countcifs, {int(f['countdlp'])} AS countdlp, {int(f['countdns'])} AS countdns,
    {int(f['countemail'])} AS countemail, {int(f['countwaf'])} AS countwaf, {int(f['countff'])} AS countff,
    {int(f['countssh'])} AS countssh
FROM lines WHERE dataset = 'fgt.traffic'
UNION ALL BY NAME
SELECT
    listener, line_id AS log_id, event_time AS ts, received_at, 'forward' AS subtype, 'policy' AS policytype, proto,
    CASE f['action'] = 'allow' WHEN true THEN 'accept' WHEN false THEN 'deny' END AS action,
    f['device_name'] AS devname, f['vsys'] AS vd, f['rule'] AS policyname, {int(f['sessionid'])} AS sessionid,
    f['src'] AS srcip, {int(f['sport'])} AS srcport, f['inbound_if'] AS srcintf, f['dst'] AS dstip,
    {int(f['dport'])} AS dstport, f['outbound_if'] AS dstintf, f['natsrc'] AS transip,
    {int(f['natsport'])} AS transport, f['natdst'] AS tranip, {int(f['natdport'])} AS tranport, f['app'] AS app,
    f['category_of_app'] AS appcat, f['srcuser'] AS srcuser, f['dynusergroup_name'] AS srcgroup,
    f['dstuser'] AS dstuser, f['src_host'] AS srcname, f['src_mac'] AS mastersrcmac, {int(f['elapsed'])} AS duration,
    {int(f['bytes_sent'])} AS sentbyte, {int(f['bytes_received'])} AS rcvdbyte, {int(f['pkts_sent'])} AS sentpkt,
    {int(f['pkts_received'])} AS rcvdpkt
FROM lines
LEFT JOIN (SELECT lower(keyword) AS name, min(proto) AS proto FROM ip_protocols GROUP BY ALL)
    ON name = lower(f['proto'])
WHERE dataset = 'panos.TRAFFIC'
