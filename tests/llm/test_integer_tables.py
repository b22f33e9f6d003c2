from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from moatlog.llm.integer_tables import IntegerCounter, IntegerIndex

VALUES = st.lists(st.integers(0, 40) | st.integers(0, 2**63 - 1), max_size=200)


@given(VALUES, VALUES)
def test_index_matches_dict_lookup(keys, other_keys):
    positions = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    actual = IntegerIndex(np.array(list(positions), np.int64)).find(
        np.array(other_keys + keys, np.int64)
    )
    assert actual.tolist() == [
        positions.get(value, len(positions)) for value in other_keys + keys
    ]


def test_index_distinguishes_keys_differing_only_in_high_bits():
    keys = np.arange(200_000) << 45
    assert (IntegerIndex(keys).find(keys) == np.arange(len(keys))).all()


@given(st.lists(VALUES, max_size=4), st.integers(1, 8))
def test_counter_counts_or_returns_every_value_at_any_capacity(batches, bits):
    counter, totals = IntegerCounter(bits), Counter()
    for batch in batches:
        totals.update(counter.add(np.array(batch, np.int64)).tolist())
    for value, count in zip(*counter.totals()):
        totals[int(value)] += count
    assert totals == Counter(value for batch in batches for value in batch)
