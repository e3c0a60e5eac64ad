"""Top-k retrieval within a shard using MaxScore (Turtle and Flood 1995), with term-pair upper bounds.

MaxScore sorts the query terms by weight and treats the lowest-weight terms as non-essential as long as their combined
upper bound is below the score threshold. Only documents with an essential term become candidates, and they are
looked up in the non-essential posting lists only while they can still reach the threshold.

Summing per-term maxima assumes that one document has the highest impact for every term. Intersecting two posting
lists gives a tighter bound on their joint impact, so more lists are skipped and candidates are pruned earlier.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class PostingList(NamedTuple):
    """Ascending row indices of a shard's documents that contain a term, with the term's score contributions."""

    rows: np.ndarray
    impacts: np.ndarray
    maximum: int

    def impacts_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's impact for each of ``rows``, or 0 for documents without the term."""
        indices = self.rows[:-1].searchsorted(rows)
        return self.impacts[indices] * (self.rows[indices] == rows)


class PairList(NamedTuple):
    """The top documents containing both terms, by descending joint impact, and the maximum joint impact."""

    leaders: Sequence[int]
    joint_maximum: int

    @classmethod
    def of(
        cls, low_weight_list: PostingList, high_weight_list: PostingList, depth: int
    ) -> PairList:
        low_weight_impacts = low_weight_list.impacts_of(high_weight_list.rows)
        intersection = np.flatnonzero(low_weight_impacts)
        joint_impacts = (
            low_weight_impacts[intersection] + high_weight_list.impacts[intersection]
        )
        return cls(
            high_weight_list.rows[
                intersection[np.argsort(-joint_impacts)[:depth]]
            ].tolist(),
            int(joint_impacts.max(initial=0)),
        )


def prefix_bounds(
    posting_lists: Sequence[PostingList], pairs: Sequence[PairList | None]
) -> list[int]:
    """For each j, return an upper bound on the score from the first j lists. ``pairs[j]`` covers lists j - 1 and j.

    Terms are grouped into singles and pairs so as to minimize the bound. A pair's bound covers both cases: a
    document contains both terms, or at most one.
    """
    bounds = [0]
    for index, (postings, pair) in enumerate(zip(posting_lists, pairs, strict=True)):
        bound = bounds[index] + postings.maximum
        if pair is not None:
            bound = min(
                bound,
                bounds[index - 1]
                + max(
                    pair.joint_maximum,
                    postings.maximum,
                    posting_lists[index - 1].maximum,
                ),
            )
        bounds.append(bound)
    return bounds


def find_top_k_candidates(
    posting_lists: Sequence[PostingList],
    pairs: Sequence[PairList | None],
    n_documents: int,
    top_k: int,
    min_score: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all documents that reach ``min_score`` and could rank in the ``top_k``, with their exact scores.

    Ties are included. ``posting_lists`` must be sorted by ascending weight. If ``min_score`` is 0, the threshold is
    initialized from the top documents of the pair lists.
    """
    threshold = max(
        min_score or _initial_score_threshold(posting_lists, pairs, top_k), 1
    )
    bounds = prefix_bounds(posting_lists, pairs)
    n_nonessential = max(
        count for count, bound in enumerate(bounds) if bound < threshold
    )
    scores = np.zeros(n_documents, np.int64)
    for essential in posting_lists[n_nonessential:]:
        scores[essential.rows] += essential.impacts
    rows = np.flatnonzero(scores >= threshold - bounds[n_nonessential])
    scores = scores[rows]
    for index in reversed(range(n_nonessential)):
        if not len(rows):
            break
        scores += posting_lists[index].impacts_of(rows)
        can_reach_threshold = scores >= threshold - bounds[index]
        rows = rows[can_reach_threshold]
        scores = scores[can_reach_threshold]
    return rows, scores


def _initial_score_threshold(
    posting_lists: Sequence[PostingList], pairs: Sequence[PairList | None], top_k: int
) -> int:
    seed_rows = np.array(
        sorted({row for pair in pairs if pair is not None for row in pair.leaders})
    )
    if len(seed_rows) < top_k:
        return 0
    return int(
        np.sort(sum(postings.impacts_of(seed_rows) for postings in posting_lists))[
            -top_k
        ]
    )
