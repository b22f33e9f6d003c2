-- uses: sessions
WITH messages AS (
    SELECT *, CASE
        WHEN upper(service) IN ('PING', 'PING6') THEN [CASE proto WHEN 1 THEN 8 ELSE 128 END, 0]
        WHEN regexp_full_match(service, '(?i)icmp6?/\d{1,3}/\d{1,3}') THEN CAST(string_split(service, '/')[2:] AS INT[])
    END AS message
    FROM sessions WHERE proto IN (1, 58)
), pairs(proto, request, reply) AS (
    VALUES (1, 8, 0), (1, 10, 9), (1, 13, 14), (1, 15, 16), (1, 17, 18),
        (58, 128, 129), (58, 130, 131), (58, 133, 134), (58, 135, 136), (58, 139, 140), (58, 144, 145)
), flows AS (
    SELECT m.*, [
        struct_pack(address := src_bits[3:], port := message[1]),
        struct_pack(address := dst_bits[3:], port := coalesce(request + reply - message[1], message[2]))
    ] AS given, CASE WHEN request IS NULL THEN given ELSE list_sort(given) END AS ends
    FROM messages m LEFT JOIN pairs p ON p.proto = m.proto AND message[1] IN (request, reply)
)
SELECT log_id, srcip, dstip, proto, message[1] AS icmp_type, message[2] AS icmp_code, CASE
    WHEN length(src_bits) = length(dst_bits) AND list_max(message) <= 255 THEN '1:' || base64(unhex(sha1(unbin(
        repeat('0', 16) || ends[1].address || ends[2].address || lpad(bin(proto), 8, '0') || repeat('0', 8)
        || lpad(bin(ends[1].port), 16, '0') || lpad(bin(ends[2].port), 16, '0')
    ))))
END AS community_id
FROM flows
