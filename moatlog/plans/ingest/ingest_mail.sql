-- uses: lines
SELECT
    line_id, event_time, dataset, priority,
    f['hfrom'] AS from_address, f['from'] AS sender_address, f['to'] AS to_address, f['subject'] AS subject,
    f['mailer'] AS x_mailer, f['direction'] AS email_direction, f['message_id'] AS message_id,
    f['session_id'] AS local_id, f['client_name'] AS source_domain,
    {found_address(f['client_ip'])} AS source_ip, {found_address(f['dst_ip'])} AS destination_ip,
    f['device_id'] AS serial_number,
    {present(list_transform(string_split(f['disposition'], ';'), lambda piece: trim(piece, ' ')))} AS dispositions
FROM lines WHERE listener = 'mail'
