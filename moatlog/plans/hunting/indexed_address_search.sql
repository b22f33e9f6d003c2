-- uses: addressed_lines
WITH valued AS (
    SELECT *, {bits(source_ip)} AS source, {bits(destination_ip)} AS destination FROM addressed_lines
), known AS (
    SELECT map_from_entries(list((address, {bits(address)}))) AS bits
    FROM unnest([
        '10.0.2.11', 'fd00::a', '198.18.0.0', '244.0.0.0', '3fff::', '10.1.0.12', '10.1.2.14', '10.0.0.0'
    ]) addresses(address)
), tested AS (
    SELECT *, unnest(['host', 'from_network', 'to_network', 'pair']) AS search_name, unnest([
        list_has_any([source, destination], [bits['10.0.2.11'], bits['fd00::a']]),
        starts_with(source, left(bits['198.18.0.0'], 2 + 18)),
        starts_with(destination, left(bits['244.0.0.0'], 2 + 7))
            OR starts_with(destination, left(bits['3fff::'], 2 + 24)),
        source BETWEEN bits['10.1.0.12'] AND bits['10.1.2.14']
            AND starts_with(destination, left(bits['10.0.0.0'], 2 + 22))
            AND {day(event_time)} BETWEEN DATE '2024-01-29' AND DATE '2024-02-02'
    ]) AS found
    FROM valued, known
)
SELECT search_name, listener, line_id, dataset, event_time, source_ip, destination_ip FROM tested WHERE found
