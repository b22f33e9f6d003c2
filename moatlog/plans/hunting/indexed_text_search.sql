-- uses: lines
WITH searches(search_name, terms, excluded) AS (
    VALUES
        ('rare', ['hold timer'], []), ('fragment', ['ogin-fai'], []), ('symbols', ['probebot/2.0 (+http'], []),
        ('accent', ['prüfung'], []), ('short', ['請求'], []), ('combined', ['nimbrix', 'close'], ['guest wifi']),
        ('unseen', ['zq-never-sent'], [])
), payloads AS (
    SELECT *, translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM lines WHERE listener <> 'collector'
)
SELECT search_name, listener, line_id, dataset, event_time, message FROM payloads, searches
WHERE list_filter(terms || excluded, lambda term: contains(folded, term)) = terms
