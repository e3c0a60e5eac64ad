"""Token alignment between two tokenizers, for distillation across models with different vocabularies.

::

    aligner = TokenAligner("teacher.json", "student.model")
    alignments = aligner.align(docs)
    aligner.describe(alignments, aligner.link_counts(alignments))

Each text is split into byte-range chunks, which are tokenized and aligned independently, each into a
``fragments.Fragment``. Most texts fit in one chunk and are never shuffled. The chunks of a long text are distributed
across tasks, and their fragments are merged by a tree reduction with one shuffle per level.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import count, starmap
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow.llm.arrays import from_binary, lengths_to_offsets, run_length_encode
from meterflow.llm.documents import document_id, text_or_empty
from meterflow.llm.fragments import Fragment, Tokens, build_fragments, find_token_links
from meterflow.llm.lookups import KeyedTable, map_with_tables
from meterflow.llm.token_bytes import (
    ByteTokenizer,
    TokenizerFile,
    split_words_lossless,
    find_word_boundaries,
)
from meterflow.llm.words import bounded_slices, unify_vocabularies
from meterflow.sources.scratch import materialize

CHUNK_BYTES = 32 << 10
FAN_IN = 8

# Bytes of text that share one word vocabulary. Larger batches reduce the fraction of words that must be encoded.
_BYTES_PER_VOCABULARY = 32 << 20
# Token processing needs many times the memory of the raw text, so use small slices and small row groups.
_SLICE_BYTES = 1 << 20
_STORAGE = {
    "compression": "zstd",
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
}
_PLACE = ["doc_id", "row", "chunk"]
# ``text`` is the chunk's byte range extended to word boundaries. ``first`` and ``end`` are offsets into ``text``.
_CHUNK = pa.struct({"text": pa.binary(), "first": pa.int64(), "end": pa.int64()})
_CUT_TEXTS = pa.schema(
    {"doc_id": pa.int64(), "levels": pa.int32(), "chunks": pa.list_(_CHUNK)}
)
_FRAGMENTS = "doc_id long, row long, chunk int, a_ids binary, b_ids binary, sizes binary, faithful boolean"
_ALIGNMENTS = "doc_id long, a_ids binary, b_ids binary, group_bits binary"
_DESCRIPTIONS = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string
"""
# Separator after a token id: within a side, after the A side, after a group, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")

_alignment_slices = partial(bounded_slices, limit=_SLICE_BYTES, column="a_ids")


class TokenAligner:
    """Aligns tokenizers A and B, loaded from local files in any format ``token_bytes.TokenizerFile`` supports."""

    def __init__(self, a_file: str | Path, b_file: str | Path):
        self._files = TokenizerFile.read(a_file), TokenizerFile.read(b_file)
        self._token_lengths = [file.load().lengths for file in self._files]

    def align(
        self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, fan_in: int = FAN_IN
    ) -> DataFrame:
        """Align each row and return a scratch table of ``doc_id`` and binary ``a_ids``, ``b_ids`` and ``group_bits``.

        Token ids are little-endian unsigned 16-bit integers, or 32-bit if either vocabulary requires it. A group ends
        at each token boundary shared by both sides and is encoded as a 0 bit per A token, then a 1 bit per B token,
        most significant bit first. Both tokenizers encode the full text with a leading space and treat special-token
        strings as plain text. ``chunk_bytes`` and ``fan_in`` do not affect the result.

        A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip it exactly. Every
        row is a separate document, even if its id is null or duplicated. Other columns are ignored, and empty input
        returns no rows.
        """
        if chunk_bytes < 1 or fan_in < 2:
            raise ValueError("chunk_bytes must be at least 1, and fan_in at least 2")
        prefixed = when(
            text_or_empty() != "", concat(lit(" "), text_or_empty())
        ).otherwise("")
        texts = docs.select(document_id(), prefixed.cast("binary").alias("text"))
        size = length("text").cast("long")
        single_chunk_cols = {
            "row": lit(0).cast("long"),
            "chunk": lit(0),
            "first": lit(0).cast("long"),
            "end": size,
        }
        results = [
            self._fragments(
                texts.where(size <= chunk_bytes).withColumns(single_chunk_cols),
                is_last=True,
            )
        ]

        split_texts = partial(
            _split_into_chunks, chunk_bytes=chunk_bytes, fan_in=fan_in
        )
        chunked = texts.where(size > chunk_bytes).mapInArrow(
            split_texts, from_arrow_schema(_CUT_TEXTS)
        )
        with_row_id = chunked.withColumn("row", monotonically_increasing_id())
        exploded = with_row_id.select(
            "doc_id", "row", "levels", posexplode("chunks").alias("chunk", "range")
        )
        chunks = materialize(exploded.select(*_PLACE, "levels", "range.*"), **_STORAGE)
        # Process each tree depth separately so a text goes through only the merge levels it needs.
        for depth in sorted(chunks.agg(collect_set("levels")).first()[0]):
            fragments = self._fragments(
                chunks.where(col("levels") == depth).repartition("row", "chunk"),
                is_last=False,
            )
            for level in range(1, depth + 1):
                fragments = _join_neighbours(
                    fragments, fan_in, *self._output(is_last=level == depth)
                )
            results.append(fragments)
        return materialize(reduce(DataFrame.union, results), **_STORAGE)

    def link_counts(self, alignments: DataFrame) -> DataFrame:
        """Count the ``documents`` in which each pair of ``a_id`` and ``b_id`` has overlapping byte ranges.

        Counts are pre-aggregated within each task, and the result size is bounded by the vocabulary sizes.
        """
        token_lengths = self._token_lengths

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _alignment_slices(batches):
                yield pa.record_batch(
                    list(run_length_encode(_count_links(batch, token_lengths).pairs)),
                    ["pair", "documents"],
                )

        partial_counts = alignments.select("a_ids", "b_ids").mapInArrow(
            count_pairs, "pair long, documents long"
        )
        return (
            partial_counts.groupBy("pair")
            .agg(F.sum("documents").alias("documents"))
            .select(
                expr(f"pair div {len(token_lengths[1])}").cast("int").alias("a_id"),
                (col("pair") % len(token_lengths[1])).cast("int").alias("b_id"),
                "documents",
            )
        )

    def describe(self, alignments: DataFrame, link_counts: DataFrame) -> DataFrame:
        """Summarize each alignment with ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and link frequencies.

        A link is a pair of A and B tokens with overlapping byte ranges. ``count_sum`` sums ``link_counts`` over the
        links, and ``n_best`` counts the links whose B id is the most frequent match for their A id, including ties.
        ``groups`` formats the alignment as a string such as ``1,2|7;3|8,9``; it is empty for a text with no tokens.
        """
        token_lengths = self._token_lengths
        # Window partitions are bounded: an A id has at most one row per B id.
        is_best = col("documents") == F.max("documents").over(
            Window.partitionBy("a_id")
        )
        key = col("a_id").cast("long") * len(token_lengths[1]) + col("b_id")
        counts = materialize(
            link_counts.select(
                key.alias("key"), "documents", is_best.cast("byte").alias("is_best")
            )
        )
        return map_with_tables(
            alignments.select("doc_id", "a_ids", "b_ids", "group_bits"),
            [counts],
            lambda batch: [_count_links(batch, token_lengths).pairs],
            partial(_summarize_alignments, token_lengths=token_lengths),
            _DESCRIPTIONS,
            _alignment_slices,
        )

    def _fragments(self, chunks: DataFrame, is_last: bool) -> DataFrame:
        files, (to_rows, schema) = self._files, self._output(is_last)

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizers = None
            for batch in bounded_slices(batches, _BYTES_PER_VOCABULARY):
                tokenizers = tokenizers or [file.load() for file in files]
                yield from starmap(to_rows, _align_chunks(batch, tokenizers))

        return chunks.select(*_PLACE, "text", "first", "end").mapInArrow(
            align_partition, schema
        )

    def _output(self, is_last: bool) -> tuple[Callable[..., pa.RecordBatch], str]:
        """Return a step's fragment serializer and output schema. The last step emits full-text alignments."""
        if is_last:
            return (
                partial(
                    _build_alignment_batch,
                    id_type=_select_id_dtype(self._token_lengths),
                ),
                _ALIGNMENTS,
            )
        return _build_fragment_batch, _FRAGMENTS


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, fan_in: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into ranges of ``chunk_bytes`` bytes, with context up to the enclosing word boundaries.

    A range may start in the middle of a token or character.
    """

    def iter_chunks(text: bytes) -> Iterator[dict]:
        boundaries = find_word_boundaries(
            np.frombuffer(text, np.uint8), np.array([0, len(text)])
        )
        for start in range(0, len(text), chunk_bytes):
            end = min(start + chunk_bytes, len(text))
            left, right = boundaries[
                [
                    boundaries.searchsorted(start, "right") - 1,
                    boundaries.searchsorted(end),
                ]
            ].tolist()
            yield {"text": text[left:right], "first": start - left, "end": end - left}

    for batch in bounded_slices(batches):
        chunks = [list(iter_chunks(text)) for text in batch["text"].to_pylist()]
        depths = [
            next(level for level in count(1) if fan_in**level >= len(doc_chunks))
            for doc_chunks in chunks
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "levels": depths, "chunks": chunks}, _CUT_TEXTS
        )


def _align_chunks(
    chunks: pa.RecordBatch, tokenizers: Sequence[ByteTokenizer]
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Tokenize and align ``chunks`` in slices, yielding each slice with its fragments."""
    batches = list(bounded_slices([chunks], _SLICE_BYTES))
    batch_words = unify_vocabularies(
        split_words_lossless(batch["text"]) for batch in batches
    )
    sides = [
        (tokenizer.ids_per_word(batch_words[0].vocabulary), tokenizer.lengths)
        for tokenizer in tokenizers
    ]
    for batch, words in zip(batches, batch_words, strict=True):
        a, b = (
            _build_tokens(ids_per_word.take(words.codes).values.to_numpy(), lengths)
            for ids_per_word, lengths in sides
        )
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1, None
        ]
        yield batch, list(
            build_fragments(
                a, b, starts + np.column_stack([batch["first"], batch["end"]])
            )
        )


def _build_tokens(ids: np.ndarray, token_lengths: np.ndarray) -> Tokens:
    return Tokens(ids, np.cumsum(token_lengths.take(ids), dtype=np.int64))


def _build_fragment_batch(
    places: pa.RecordBatch, found: Sequence[Fragment]
) -> pa.RecordBatch:
    columns = map(
        pa.array, zip(*(fragment.to_row() for fragment in found), strict=True)
    )
    return pa.record_batch(
        [*places.select(_PLACE).columns, *columns], [*_PLACE, *Fragment._fields]
    )


def _build_alignment_batch(
    places: pa.RecordBatch, found: Sequence[Fragment], id_type: np.dtype
) -> pa.RecordBatch:
    columns = map(
        pa.array, zip(*(fragment.closed(id_type) for fragment in found), strict=True)
    )
    return pa.record_batch(
        [places["doc_id"], *columns], ["doc_id", "a_ids", "b_ids", "group_bits"]
    )


def _select_id_dtype(token_lengths: Sequence[np.ndarray]) -> np.dtype:
    return np.dtype("<u2" if max(map(len, token_lengths)) <= 2**16 else "<u4")


def _join_neighbours(
    rows: DataFrame, fan_in: int, to_rows: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Run one level of the tree reduction, merging every ``fan_in`` consecutive fragments of a text."""

    def merge_fragments(group: pa.Table) -> pa.Table:
        sorted_rows = group.sort_by("order").select(Fragment._fields).to_pylist()
        merged = reduce(
            Fragment.then, (Fragment.from_row(**row) for row in sorted_rows)
        )
        return pa.table(to_rows(group.to_batches()[0][:1], [merged]))

    keyed_by_parent = rows.withColumns(
        {"order": col("chunk"), "chunk": floor(col("chunk") / fan_in).cast("int")}
    )
    return keyed_by_parent.groupBy("row", "chunk").applyInArrow(merge_fragments, schema)


class _LinkCounts(NamedTuple):
    """Per-document occurrence counts for each distinct pair of linked token ids, sorted by pair."""

    pairs: np.ndarray
    documents: np.ndarray
    occurrences: np.ndarray


def _count_links(
    alignments: pa.RecordBatch, token_lengths: Sequence[np.ndarray]
) -> _LinkCounts:
    (a_ids, n_a), (b_ids, _) = (
        from_binary(alignments[side], _select_id_dtype(token_lengths))
        for side in ("a_ids", "b_ids")
    )
    a_indices, b_indices = find_token_links(
        *map(_build_tokens, (a_ids, b_ids), token_lengths)
    )
    row_bits = len(alignments).bit_length()
    a_keys = (a_ids.astype(np.int64) * len(token_lengths[1]) << row_bits) + np.repeat(
        np.arange(len(n_a)), n_a
    )
    packed_keys = a_keys[a_indices] + (b_ids.astype(np.int64) << row_bits)[b_indices]
    packed_keys.sort()
    packed_keys, occurrences = run_length_encode(packed_keys)
    return _LinkCounts(
        packed_keys >> row_bits, packed_keys & ((1 << row_bits) - 1), occurrences
    )


def _summarize_alignments(
    alignments: pa.RecordBatch, counts: KeyedTable, token_lengths: Sequence[np.ndarray]
) -> pa.RecordBatch:
    links = _count_links(alignments, token_lengths)
    pairs, docs_per_pair = run_length_encode(links.pairs)
    lookup_indices = np.repeat(counts.places(pairs), docs_per_pair)

    def sum_over_links(values: np.ndarray | int) -> np.ndarray:
        sums = np.zeros(len(alignments), np.int64)
        np.add.at(sums, links.documents, links.occurrences * values)
        return sums

    (a_ids, n_a), (b_ids, n_b) = (
        from_binary(alignments[side], _select_id_dtype(token_lengths))
        for side in ("a_ids", "b_ids")
    )
    packed = zip(alignments["group_bits"].to_pylist(), n_a + n_b, strict=True)
    is_b = (
        np.concatenate(
            [
                np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
                for bits, size in packed
            ]
        )
        == 1
    )
    ids = np.empty(len(is_b), np.int32)
    doc_offsets = lengths_to_offsets(n_a + n_b)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a_ids, b_ids
    side_ends = np.cumsum(run_length_encode(is_b)[1]) - 1
    return pa.record_batch(
        {
            "doc_id": alignments["doc_id"],
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(side_ends.searchsorted(doc_offsets)) // 2,
            "n_links": sum_over_links(1),
            "n_best": sum_over_links(counts["is_best"][lookup_indices]),
            "count_sum": sum_over_links(counts["documents"][lookup_indices]),
            "groups": _format_groups(ids, side_ends, doc_offsets),
        }
    )


def _format_groups(
    ids: np.ndarray, side_ends: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    """Format each document's alignment groups as a string.

    ``ids`` holds each group's A tokens followed by its B tokens; ``side_ends`` indexes each side's last token.
    """
    separator_codes = np.zeros(len(ids), np.int32)
    for separator, end_indices in enumerate(
        [side_ends[::2], side_ends[1::2], doc_offsets[doc_offsets > 0] - 1], 1
    ):
        separator_codes[end_indices] = separator
    is_used = np.bincount(ids) > 0
    id_strings = pa.array(np.flatnonzero(is_used)).cast(pa.string())
    suffixed = pa.concat_arrays(
        [
            pc.binary_join_element_wise(id_strings, separator, "")
            for separator in _SEPARATORS
        ]
    )
    tokens = suffixed.take(
        separator_codes * len(id_strings) + lengths_to_offsets(is_used).take(ids)
    )
    return pc.binary_join(pa.LargeListArray.from_arrays(doc_offsets, tokens), "")
