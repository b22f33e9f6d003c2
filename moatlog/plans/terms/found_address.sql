-- The first address that stands alone in free text.
list_filter(
    list_transform(
        regexp_extract_all($1, '[A-Za-z0-9.:]+'), lambda run: regexp_replace(run, '^(\d+\.\d+\.\d+\.\d+):\d+$', '\1')
    ),
    lambda candidate: {is_address(candidate)}
)[1]
