-- uses: services
SELECT log_id, transport_name, transport_port, protocol_category FROM services
