"""Exact subset-sum solver that runs on executors, one block of postings at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd


def find_subset(amounts: Sequence[int], target: int) -> list[int] | None:
    """Return the indices of a subset of the positive ``amounts`` that sums to ``target``, or None if there is none.

    The subset comes from the shortest prefix of ``amounts`` that contains a solution. The search is meet-in-the-middle,
    with amounts assigned alternately to two halves. Each half tracks its distinct partial sums, pruning those that can
    no longer contribute to the target, until a sum from each half adds up to it. Subset size is unlimited, and the
    number of sums per half is bounded by ``target``.
    """
    if sum(amounts) < target or target % np.gcd.reduce(amounts):
        return None
    sums = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
    new_sums_by_index = []
    remaining = [sum(amounts)] * 2
    for index, amount in enumerate(amounts):
        half = index % 2
        remaining[half] -= amount
        new_sums = np.setdiff1d(
            sums[half][sums[half] <= target - amount] + amount,
            sums[half],
            assume_unique=True,
        )
        new_sums_by_index.append(new_sums)
        matching_sums = new_sums[
            np.isin(target - new_sums, sums[1 - half], assume_unique=True)
        ]
        if len(matching_sums):
            return _backtrack_subset(
                amounts,
                new_sums_by_index,
                {half: matching_sums[0], 1 - half: target - matching_sums[0]},
            )
        merged_sums = np.concatenate([sums[half], new_sums])
        sums[half] = merged_sums[merged_sums >= max(target - remaining[half], 0)]
    return None


def settle_block(max_days_late: int, block: pd.DataFrame) -> pd.DataFrame:
    """Greedily match the block's lines, in order, to sets of unmatched postings. Return ``line``/``posting`` pairs.

    Candidates are postings in the line's date window that have a smaller amount and whose ``text`` either starts with
    the line's payee (``wanted``) or is a prefix of the line's ``text``. A line stays unmatched only if no subset of
    its remaining candidates sums to its amount.
    """
    block = block.sort_values(["day", "id", "cents", "row"])
    lines = block[block["is_line"]]
    postings = block[~block["is_line"]]
    row_ids, days, cents, texts = (
        postings[name].to_numpy() for name in ("row", "day", "cents", "text")
    )
    is_unmatched = np.ones(len(postings), bool)
    matches = []
    for line in lines.itertuples():
        start, end = np.searchsorted(days, [line.day, line.day + max_days_late + 1])
        eligible_indices = start + np.flatnonzero(
            is_unmatched[start:end] & (cents[start:end] < line.cents)
        )
        payee_prefix = f"{line.wanted} "
        candidates = [
            i
            for i in eligible_indices
            if f"{texts[i]} ".startswith(payee_prefix) or line.text.startswith(texts[i])
        ]
        matched_indices = [
            candidates[i]
            for i in find_subset(cents[candidates].tolist(), line.cents) or ()
        ]
        is_unmatched[matched_indices] = False
        matches += [
            (line.row, row_ids[i], len(matched_indices)) for i in matched_indices
        ]
    return pd.DataFrame(matches, columns=["line", "posting", "parts"])


def _backtrack_subset(
    amounts: Sequence[int],
    new_sums_by_index: Sequence[np.ndarray],
    half_sums: dict[int, int],
) -> list[int]:
    """Recover the subset's indices by backtracking from each half's sum via the amount that first produced it."""
    indices = []
    for index in reversed(range(len(new_sums_by_index))):
        if half_sums[index % 2] in new_sums_by_index[index]:
            half_sums[index % 2] -= amounts[index]
            indices.append(index)
    return indices[::-1]
