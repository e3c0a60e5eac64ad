"""Alignment of two tokenizations over a byte range, represented as a monoid.

A *group* consists of the A and B tokens between two consecutive shared token boundaries. A token belongs to the byte
range it ends in, and a range may start and end mid-group. Its fragment therefore has an open prefix that continues
the previous range, zero or more closed groups, and an open suffix. Concatenating two fragments merges the left
suffix with the right prefix. This is associative, so fragments can be combined in any order-preserving tree reduction.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterflow.llm.arrays import lengths_to_offsets
from meterflow.llm.token_bytes import LOST

TOKEN_ID = np.dtype("<i4")
GROUP_SIZE = np.dtype(("<i4", 2))


class Tokens(NamedTuple):
    ids: np.ndarray
    # End byte offset of each token.
    ends: np.ndarray


class Fragment(NamedTuple):
    """A partial alignment. ``sizes`` holds the A and B token counts of the prefix, each closed group and the suffix.

    If no group ends in the range, ``sizes`` has a single row that is both prefix and suffix. ``faithful`` is true if
    both tokenizations are lossless over the range.
    """

    a_ids: np.ndarray = np.zeros(0, TOKEN_ID)
    b_ids: np.ndarray = np.zeros(0, TOKEN_ID)
    sizes: np.ndarray = np.zeros(1, GROUP_SIZE)
    faithful: bool = True

    @classmethod
    def from_row(
        cls, a_ids: bytes, b_ids: bytes, sizes: bytes, is_lossless: bool
    ) -> Fragment:
        ids = np.frombuffer(a_ids, TOKEN_ID), np.frombuffer(b_ids, TOKEN_ID)
        return cls(*ids, np.frombuffer(sizes, GROUP_SIZE), is_lossless)

    def to_row(self) -> tuple[bytes, bytes, bytes, bool]:
        return (
            *(array.astype(TOKEN_ID, copy=False).tobytes() for array in self[:3]),
            self.faithful,
        )

    @property
    def prefix(self) -> np.ndarray:
        return self.sizes[0]

    @property
    def suffix(self) -> np.ndarray:
        return self.sizes[-1]

    def then(self, right: Fragment) -> Fragment:
        """Concatenate this fragment with that of the next byte range. ``Fragment()`` is the identity."""
        return Fragment(
            np.concatenate([self.a_ids, right.a_ids]),
            np.concatenate([self.b_ids, right.b_ids]),
            np.vstack([self.sizes[:-1], self.suffix + right.prefix, right.sizes[1:]]),
            self.faithful and right.faithful,
        )

    def closed(self, id_type: np.dtype) -> tuple[bytes, bytes, bytes]:
        """Serialize a full text's A ids, B ids and groups. A group is a 0 bit per A token, then a 1 bit per B token.

        The start of the text closes the prefix, and the suffix is empty.
        """
        if not self.faithful:
            return b"", b"", b""
        bits = np.packbits(
            np.repeat(np.arange(self.sizes.size) % 2 == 1, self.sizes.ravel())
        )
        return (
            self.a_ids.astype(id_type).tobytes(),
            self.b_ids.astype(id_type).tobytes(),
            bits.tobytes(),
        )


def build_fragments(
    a: Tokens, b: Tokens, byte_ranges: np.ndarray
) -> Iterator[Fragment]:
    """Yield a fragment for each (start, end) row of ``byte_ranges``, given two tokenizations of the same bytes."""
    end_flags = token_end_flags(a, b)
    a_last_indices, b_last_indices = (
        np.flatnonzero(end_flags[tokens.ends] == 3) for tokens in (a, b)
    )
    group_ends = np.column_stack([a_last_indices, b_last_indices]) + 1
    index_ranges = (
        ends.searchsorted(byte_ranges, "right").tolist()
        for ends in (a.ends, b.ends, a.ends[a_last_indices])
    )
    for (a_start, a_end), (b_start, b_end), (start_group, end_group) in zip(
        *index_ranges, strict=True
    ):
        a_ids = a.ids[a_start:a_end]
        b_ids = b.ids[b_start:b_end]
        boundaries = np.concatenate(
            [[(a_start, b_start)], group_ends[start_group:end_group], [(a_end, b_end)]]
        )
        yield Fragment(
            a_ids,
            b_ids,
            boundaries[1:] - boundaries[:-1],
            LOST not in a_ids and LOST not in b_ids,
        )


def token_end_flags(a: Tokens, b: Tokens) -> np.ndarray:
    """Return a bitmask per byte offset: 1 if an A token ends there, 2 if a B token does, and 3 if both do."""
    end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    end_flags[a.ends] = 1
    end_flags[b.ends] += 2
    return end_flags


def find_token_links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of A and B tokens whose byte spans overlap, with one pair per distinct end offset."""
    end_flags = token_end_flags(a, b)
    end_flags = end_flags[np.flatnonzero(end_flags > 0)]
    return (
        lengths_to_offsets(end_flags & 1)[:-1],
        lengths_to_offsets(end_flags >> 1)[:-1],
    )
