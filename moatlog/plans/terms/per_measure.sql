-- Applies an expression over `vals`, one measure's values in a group, to every measure in column `logs`.
list_transform(
    list_transform(range(1, 21), lambda measure: list_transform(logs, lambda one_log: one_log[measure])),
    lambda vals: $1
)
