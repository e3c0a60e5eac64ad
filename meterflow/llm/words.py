"""Dictionary-encoded words for a batch of texts, used to vectorize operations that would be too slow word by word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterflow.llm.arrays import RollingHash, expand, lengths_to_offsets

SLICE_BYTES = 2 << 20


def bounded_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices in which ``column`` exceeds ``limit`` bytes by at most one row.

    Spark sizes batches by row count, and word-level processing needs many times the memory of the raw text. Unused
    memory is released to the OS after each batch because Python workers are reused across tasks.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        split_points = np.linspace(0, offsets[-1], offsets[-1] // limit + 2)
        for start, end in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return words.respelled(words.vocabulary)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Return a copy with the vocabulary replaced, dropping words that map to the empty string."""
        return Words(vocabulary, self.codes, self.offsets).only(
            pc.binary_length(vocabulary).to_numpy()[self.codes] > 0
        )

    def only(self, mask: np.ndarray) -> Words:
        return Words(
            self.vocabulary,
            self.codes[mask],
            self.offsets - np.flatnonzero(~mask).searchsorted(self.offsets),
        )

    def rolling_hash(self) -> RollingHash:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return RollingHash(
            np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
                self.codes
            ]
        )

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        span_idx, positions = expand(lengths)
        span_words = self.vocabulary.take(self.codes[starts[span_idx] + positions])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), span_words), " "
        )


def unify_vocabularies(slices: Iterable[Words]) -> list[Words]:
    """Re-encode the slices against a shared vocabulary. Splitting texts into words one slice at a time saves memory."""
    word_slices = list(slices)
    unified = pa.concat_arrays(
        [words.vocabulary for words in word_slices]
    ).dictionary_encode()
    codes = unified.indices.to_numpy()
    for i, words in enumerate(word_slices):
        word_slices[i] = Words(unified.dictionary, codes[words.codes], words.offsets)
        codes = codes[len(words.vocabulary) :]
    pa.default_memory_pool().release_unused()
    return word_slices
