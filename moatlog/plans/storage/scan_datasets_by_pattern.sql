-- uses: lines
SELECT listener, line_id, dataset, event_time, message FROM lines
WHERE (contains(dataset, '.traffic') OR dataset = 'panos.TRAFFIC')
    AND event_time >= TIMESTAMPTZ '2024-01-29 06:30:00+00' AND event_time < TIMESTAMPTZ '2024-02-04 18:16:00+00'
