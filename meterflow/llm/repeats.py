"""Substring deduplication using matching statistics on one compressed FM-index per shard.

Matching every document against every shard would be quadratic in the corpus size, so shards are partitioned by
content. A window's *anchor* is the minimum hash of its word n-grams (its minimizer), and consecutive windows with
the same anchor form a *passage*. Identical windows have identical anchors, so sharding passages by anchor
co-locates all occurrences of a repeat in one shard.

1. Reduce documents to the positions and hashes of their passages. A passage whose anchor occurs only once
   cannot contain a repeat and is filtered out.
2. Extract one copy of each remaining passage and shuffle it to its shard. Duplicates are only counted, so a
   passage that occurs in a third of all documents costs no more than any other.
3. Index each shard's passages and match them against that index. Report spans of at least one window that
   also occur elsewhere.
4. Join these spans back to all copies of their passage and remove them from the documents.

An anchor in a common phrase would skew one shard with a growing number of distinct passages. Each window with
such a *hot* anchor therefore becomes its own passage, anchored by the hash of its full content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from meterflow.llm.arrays import expand
from meterflow.llm.documents import (
    ROWS_PER_SALT,
    document_id,
    shuffle_partitions,
    text_or_empty,
)
from meterflow.llm.fm_index import FmIndex
from meterflow.llm.words import Words, bounded_slices
from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import keeps_only_result, materialize

ANCHOR_WORDS = 8
PASSAGES_PER_SHARD = 20_000
# Sample one in this many texts to detect hot anchors. They affect only shard balance, never the result.
_TEXTS_PER_PROBE = 50
# Caps the broadcast list of hot anchors at 8 MB.
MAX_CROWDED_ANCHORS = 1_000_000

# Rows with the same text have the same spans, so these columns suffice as a row key even without unique ids.
_ROW = ["row_id", "text_hash"]
_PASSAGE = ["anchor", "content"]
_SPANS = "array<struct<start int, length int>>"


def remove_repeats(
    docs: DataFrame, window: int = 35, passages_per_shard: int = PASSAGES_PER_SHARD
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position in ``docs``.

    All occurrences are removed, including overlapping ones and those within one document. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (spans of zero-based ``start`` and ``length``,
    in words) and ``text`` (the remaining words, joined by single spaces).

    A null text has no words, and long texts are not truncated. Ids may be null or duplicated; a duplicate row is
    treated like any other copy. Other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    row_id = coalesce(document_id(), xxhash64(text))
    texts = docs.select(
        document_id(), text, row_id.alias("row_id"), F.hash(text).alias("text_hash")
    )
    hot_anchors = _find_hot_anchors(texts, window, passages_per_shard // 10)
    candidates = _with_repeated_anchor(_extract_passages(texts, window, hot_anchors))
    representative = F.min(struct(*_ROW, "start", "length")).alias("copy")
    passage_counts = candidates.groupBy(_PASSAGE).agg(
        count("*").alias("count"), representative
    )
    distinct = materialize(passage_counts.select(*_PASSAGE, "count", "copy.*"))
    num_partitions = shuffle_partitions(docs)
    num_shards = num_partitions * (
        distinct.count() // (num_partitions * passages_per_shard) + 1
    )

    # Both joins with the texts have the same plan shape, so Spark shuffles the texts only once.
    source_texts = _collect_rows_per_text(
        texts, distinct, "start", "length", "count", *_PASSAGE
    ).filter(size("listed") > 0)
    passages = source_texts.mapInArrow(
        _slice_passages, "anchor long, content long, count long, text string"
    )
    sharded = passages.withColumn("shard", pmod(F.hash("anchor"), lit(num_shards)))
    # Hash partitioning on the shard id would assign several shards to some tasks and none to others.
    matches = (
        sharded.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, window),
            "anchor long, content long, offset int, length int",
        )
    )
    spans = salted_join(
        candidates.drop("length"),
        matches,
        _PASSAGE,
        "row_id",
        "inner",
        distinct,
        ROWS_PER_SALT,
    )
    with_spans = _collect_rows_per_text(
        texts,
        spans.withColumn("start", col("start") + col("offset")),
        "start",
        "length",
    )
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, removed {_SPANS}, text string",
    )


def _extract_passages(
    texts: DataFrame, window: int, hot_anchors: np.ndarray
) -> DataFrame:
    """Return each passage's row key, ``start`` and ``length`` in words, ``anchor`` and ``content`` hash."""
    hot_anchors_bc = texts.sparkSession.sparkContext.broadcast(hot_anchors)

    def locate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = Words.of(batch["text"])
            rows, positions = expand(np.maximum(words.counts - window + 1, 0))
            if not len(rows):
                continue
            runs = _WindowRuns.of(
                words, words.offsets[rows] + positions, window, hot_anchors_bc.value
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows[runs.firsts]) for name in _ROW},
                    "start": positions[runs.firsts].astype(np.int32),
                    "length": runs.lengths.astype(np.int32),
                    "anchor": runs.anchors,
                    "content": runs.contents,
                }
            )

    return texts.mapInArrow(
        locate_passages,
        "row_id long, text_hash int, start int, length int, anchor long, content long",
    )


@dataclass(frozen=True)
class _WindowRuns:
    """Parallel arrays of each passage's first window index, length in words, anchor hash and content hash."""

    firsts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray

    @classmethod
    def of(
        cls, words: Words, starts: np.ndarray, window: int, hot_anchors: np.ndarray
    ) -> _WindowRuns:
        """Group the windows that begin at ``starts`` into passages. ``hot_anchors`` must be sorted."""
        rolling_hash = words.rolling_hash()
        anchor_words = min(ANCHOR_WORDS, window)
        positions = np.arange(len(words.codes) - anchor_words + 1)
        ngram_hashes = rolling_hash.between(positions, positions + anchor_words).view(
            np.int64
        )
        anchor_pos = _leftmost_minimum(ngram_hashes, window - anchor_words + 1)[starts]
        is_run_start = np.diff(anchor_pos, prepend=-1) != 0
        anchors = ngram_hashes[anchor_pos[is_run_start]]
        is_hot = (
            hot_anchors.searchsorted(anchors, "right")
            > hot_anchors.searchsorted(anchors)
        )[np.cumsum(is_run_start) - 1]
        run_starts = np.flatnonzero(is_run_start | is_hot)
        lengths = np.diff(run_starts, append=len(starts)) + window - 1
        contents = rolling_hash.between(
            starts[run_starts], starts[run_starts] + lengths
        ).view(np.int64)
        return cls(
            run_starts,
            lengths,
            np.where(
                is_hot[run_starts], contents, ngram_hashes[anchor_pos[run_starts]]
            ),
            contents,
        )


def _leftmost_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = 2**32 - 1
    minima = hashes & ~index_mask | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & index_mask


def _find_hot_anchors(texts: DataFrame, window: int, limit: int) -> np.ndarray:
    """Return the sorted anchors estimated from a sample to have more than ``limit`` distinct passages."""
    sample = _extract_passages(
        texts.filter(pmod("text_hash", lit(_TEXTS_PER_PROBE)) == 0),
        window,
        np.zeros(0, np.int64),
    )
    anchor_counts = sample.groupBy("anchor").agg(
        count_distinct("content").alias("count")
    )
    hot_anchors = anchor_counts.filter(col("count") > max(limit // _TEXTS_PER_PROBE, 1))
    return np.sort(
        hot_anchors.orderBy(desc("count"))
        .limit(MAX_CROWDED_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


@keeps_only_result
def _with_repeated_anchor(passages: DataFrame) -> DataFrame:
    passages = materialize(passages)
    repeated = materialize(passages.groupBy("anchor").count().filter(col("count") > 1))
    return salted_join(
        passages,
        repeated.drop("count"),
        ["anchor"],
        "row_id",
        "inner",
        repeated,
        ROWS_PER_SALT,
    )


def _collect_rows_per_text(
    texts: DataFrame, rows: DataFrame, *fields: str
) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with the ``fields`` of its matching ``rows`` in ``listed`` (null if none).

    Collecting a set keeps the array size bounded by the text length, however often the row is duplicated.
    """
    collected = rows.groupBy(_ROW).agg(collect_set(struct(*fields)).alias("listed"))
    return texts.join(collected.hint("shuffle_hash"), _ROW, "left").select(
        "doc_id", "text", "listed"
    )


def _get_batch_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative word offsets and the lengths of the ``listed`` spans."""
    spans = batch["listed"].flatten()
    text_starts = np.repeat(
        words.offsets[:-1], batch["listed"].value_lengths().fill_null(0)
    )
    return (
        text_starts + spans.field("start").to_numpy(),
        spans.field("length").to_numpy(),
    )


def _slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches):
        words, passages = Words.of(batch["text"]), batch["listed"].flatten()
        metadata = {name: passages.field(name) for name in (*_PASSAGE, "count")}
        yield pa.record_batch(
            {**metadata, "text": words.joined(*_get_batch_spans(batch, words))}
        )


def _find_shard_repeats(passages: pa.Table, window: int) -> pa.Table:
    """Find the maximal spans of at least ``window`` words in the shard's passages that also occur elsewhere."""
    words = Words.of(passages["text"].combine_chunks())
    # Each passage is indexed once, so every span matches itself. A self-match counts only for duplicated passages.
    min_occurrences = np.where(passages["count"].to_numpy() > 1, 1, 2)
    lengths = FmIndex(words.codes, words.offsets).matching_statistics(
        words.codes, words.offsets, min_occurrences
    )
    rows, positions = expand(words.counts)
    is_maximal = (lengths >= window) & (
        (positions == 0) | (np.roll(lengths, 1) <= lengths)
    )
    spans = {
        "offset": positions[is_maximal].astype(np.int32),
        "length": lengths[is_maximal].astype(np.int32),
    }
    return pa.table(
        {**{name: passages[name].take(rows[is_maximal]) for name in _PASSAGE}, **spans}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches):
        words = Words.of(batch["text"])
        starts, lengths = _get_batch_spans(batch, words)
        start_counts, end_counts = (
            np.bincount(edges, minlength=len(words.codes) + 1)
            for edges in (starts, starts + lengths)
        )
        is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
        remaining_words = words.only(~is_covered)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - remaining_words.counts,
                "removed": _covered_spans(is_covered, words.offsets),
                "text": remaining_words.joined(
                    remaining_words.offsets, remaining_words.counts
                ),
            }
        )


def _covered_spans(is_covered: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the maximal runs of covered words in each text."""
    boundaries = np.union1d(offsets, np.flatnonzero(np.diff(is_covered)) + 1)
    is_span = is_covered[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    lengths = np.diff(boundaries)[is_span]
    span_offsets = starts.searchsorted(offsets)
    positions = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [positions.astype(np.int32), lengths.astype(np.int32)], ["start", "length"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)
