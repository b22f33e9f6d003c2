-- A list without its null and empty items; null if none remain.
nullif(list_filter($1, lambda item: item <> ''), [])
