-- All public suffix rules as one list.
SELECT list(suffix_rule) AS suffix_rules FROM public_suffixes
