-- [suffix, registered domain, subdomain] of a host name. Needs the column of suffix_rules.
list_transform([string_split(regexp_replace(lower($1), '\.$', ''), '.')], lambda labels: list_transform(
    [coalesce(
        list_max(list_filter(range(1, len(labels) + 1), lambda n:
            list_contains(suffix_rules, '!' || array_to_string(labels[-n:], '.')))) - 1,
        list_max(list_filter(range(2, len(labels) + 1), lambda n:
            list_contains(suffix_rules, array_to_string(labels[-n:], '.'))
            OR list_contains(suffix_rules, '*.' || array_to_string(labels[1 - n:], '.')))),
        1
    )],
    lambda depth: CASE WHEN NOT list_contains(labels, '') AND NOT {is_address($1)} THEN [
        array_to_string(labels[-depth:], '.'),
        CASE WHEN len(labels) > depth THEN array_to_string(labels[-depth - 1:], '.') END,
        CASE WHEN len(labels) > depth + 1 THEN array_to_string(labels[:-depth - 2], '.') END
    ] END
)[1])[1]
