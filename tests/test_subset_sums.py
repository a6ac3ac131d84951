"""Property-based test of the subset-sum search against brute force."""

from __future__ import annotations

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.operators.subset_sums import find_subset


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(1, 150))
def test_find_subset_matches_brute_force(amounts, total):
    exists = any(
        sum(subset) == total
        for size in range(len(amounts))
        for subset in combinations(amounts, size + 1)
    )
    indices = find_subset(amounts, total)
    assert (indices is not None) == exists
    if exists:
        assert (
            len(set(indices)) == len(indices)
            and sum(amounts[index] for index in indices) == total
        )
