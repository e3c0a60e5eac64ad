"""Ranked lexical search: exact BM25 results from an inverted index that is sharded by document.

::

    index = LexicalIndex.build(docs).with_pair_lists(query_log)
    index.search(queries, top=10)

A shard is a size-bounded batch of documents, indexed by the task that read it, so no text is shuffled and frequent
terms are spread over all shards. A search shuffles only the posting lists of its terms. It processes the shards in
ranges of increasing size (*waves*), and the results so far set the score threshold for each wave. ``max_score``
handles pruning within a shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    run_length_encode,
    to_binary,
)
from meterflow.llm.documents import ascii_lower, document_id, text_or_empty
from meterflow.llm.max_score import PairList, PostingList, find_top_k_candidates
from meterflow.llm.words import Words, bounded_slices
from meterflow.sources.scratch import keeps_only_result, materialize
from meterflow.sources.store import create_empty_df

# Terms are runs of ASCII letters, ASCII digits and any non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 16 << 20
# Queries are processed in blocks of about this many terms to bound the broadcast size.
TERMS_PER_BLOCK = 200_000
# Number of top-scoring documents that a pair list stores for an intersection.
PAIR_LIST_DEPTH = 8

_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# A term's postings are (row, term frequency). The empty term holds the shard's document directory: (doc_id, length).
_DIRECTORY = ""
_POSTING = np.dtype(("<u4", 2))
_DIRECTORY_ENTRY = np.dtype(("<i8", 2))
# A shard id is the task's partition id followed by a counter of this many bits.
_SHARD_BITS = 20
_FIRST_WAVE_TASKS, _WAVE_GROWTH = 4, 16
_PAIR = ["lighter", "heavier"]
_PAIR_LISTS = pa.schema(
    {
        "shard": pa.int64(),
        **dict.fromkeys(_PAIR, pa.string()),
        "leaders": pa.list_(pa.int32()),
        "joint_maximum": pa.int64(),
    }
)
_HITS = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order."""

    documents: int
    total_length: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency, scaled by 1000."""
        return floor(1000 * log((2 * self.documents + 2) / (2 * doc_freq + 1)))

    def dampings(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the term frequency that scores half a term's weight at each document length, scaled by 1000."""
        relative_lengths = (
            self.b_percent
            * self.documents
            * doc_lengths.astype(object)
            // max(self.total_length, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impacts(
        weights: np.ndarray, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        return weights * (10**9 * term_freqs // (1000 * term_freqs + length_norms))


class _QueryBlock(NamedTuple):
    # Each query's terms that occur in the corpus, sorted by ascending weight.
    terms: dict[int, list[str]]
    # The postings of these terms with their ``weight``, plus the shards' document directories.
    lists: DataFrame

    @property
    def neighbours(self) -> list[tuple[str, str]]:
        return sorted(
            {pair for terms in self.terms.values() for pair in pairwise(terms)}
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index.

    ``postings`` has one row per shard and term, and ``pair_lists`` has one per shard and precomputed term pair.
    """

    postings: DataFrame
    pair_lists: DataFrame
    scoring: Bm25
    last_shard: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        k1_tenths: int = 20,
        b_percent: int = 50,
        shard_bytes: int = SHARD_BYTES,
    ) -> LexicalIndex:
        """Index the full text of every document, lowercasing only A-Z.

        A text that is null or has no terms never matches and does not count as a document. Rows with a null id are
        dropped, and every other row is a document, including duplicates. Other columns are ignored, and empty
        input produces an empty index.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard = TaskContext.get().partitionId() << _SHARD_BITS
            for shard, batch in enumerate(
                bounded_slices(batches, shard_bytes), first_shard
            ):
                yield from _build_shard_postings(batch, shard)

        texts = docs.select(document_id(), text_or_empty()).where(
            col("doc_id").isNotNull()
        )
        schema = (
            "shard long, term string, documents long, occurrences long, postings binary"
        )
        postings = materialize(texts.mapInArrow(index_partition, schema))
        directories = postings.where(col("term") == _DIRECTORY)
        totals = directories.agg(
            F.sum("documents"), F.sum("occurrences"), F.max("shard")
        ).first()
        num_docs, total_length, last_shard = (total or 0 for total in totals)
        empty_pair_lists = create_empty_df(
            docs.sparkSession, from_arrow_schema(_PAIR_LISTS)
        )
        return cls(
            postings,
            empty_pair_lists,
            Bm25(num_docs, total_length, k1_tenths, b_percent),
            last_shard,
        )

    def with_pair_lists(self, query_log: DataFrame) -> LexicalIndex:
        """Return a copy with precomputed intersections for all terms that are adjacent by weight in a logged query.

        These speed up any later query in which the same terms are adjacent, and do not affect results.
        """
        return replace(self, pair_lists=self._intersect(query_log))

    @keeps_only_result
    def search(self, queries: DataFrame, top: int) -> DataFrame:
        """Return the top hits per query (``item_id``, ``text``) as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        Each query returns up to ``top`` documents with a positive score. Ranks start at 1, and ties are broken by
        ascending id. Each distinct query term counts once, regardless of query length. A query that is null or has
        no indexed term returns no rows. Rows with a null ``item_id`` are dropped, and rows with the same
        ``item_id`` are merged into one query with all their terms.
        """
        if top < 1:
            raise ValueError("top must be at least 1")
        empty_hits = _top_k_per_query(create_empty_df(queries.sparkSession, _HITS), top)
        results = [empty_hits]
        for block in self._blocks(queries):
            top_hits = empty_hits
            for wave in self._waves():
                thresholds = dict(
                    top_hits.where(col("rank") == top)
                    .select("item_id", "score")
                    .collect()
                )
                top_hits = materialize(
                    _top_k_per_query(
                        top_hits.drop("rank").union(
                            self._hits(block, wave, thresholds, top)
                        ),
                        top,
                    )
                )
            results.append(top_hits)
        return reduce(DataFrame.union, results)

    def _blocks(self, queries: DataFrame) -> Iterator[_QueryBlock]:
        term = explode(
            array_distinct(
                regexp_extract_all(ascii_lower(text_or_empty()), lit(TERM), 0)
            )
        )
        query_terms = materialize(
            queries.select(col("item_id").cast("long"), term.alias("term"))
            .dropna()
            .distinct()
        )
        num_blocks = math.ceil(query_terms.count() / TERMS_PER_BLOCK)
        for block_id in range(num_blocks):
            block_terms = query_terms.where(
                pmod(xxhash64("item_id"), lit(num_blocks)) == block_id
            )
            lookup_terms = block_terms.select(
                explode(array("term", lit(_DIRECTORY))).alias("term")
            )
            by_term = self.postings.join(
                broadcast(lookup_terms), "term", "left_semi"
            ).groupBy("term")
            weights = broadcast(
                materialize(
                    by_term.agg(self.scoring.weight(F.sum("documents")).alias("weight"))
                )
            )
            terms_by_weight = sort_array(collect_list(struct("weight", "term")))["term"]
            terms = (
                block_terms.join(weights, "term")
                .groupBy("item_id")
                .agg(terms_by_weight)
            )
            yield _QueryBlock(
                dict(terms.collect()),
                self.postings.join(weights, "term").drop("occurrences"),
            )

    def _waves(self) -> Iterator[Column]:
        """Yield one filter per shard range. Ranges are stored in separate files, so all waves add up to one scan."""
        start, end = 0, _FIRST_WAVE_TASKS << _SHARD_BITS
        while start <= self.last_shard:
            yield col("shard").between(start, end - 1)
            start, end = end, end * _WAVE_GROWTH

    @keeps_only_result
    def _intersect(self, query_log: DataFrame) -> DataFrame:
        new_lists = [
            _build_pair_lists(block.lists, block.neighbours, self.scoring)
            for block in self._blocks(query_log)
        ]
        return reduce(DataFrame.union, new_lists, self.pair_lists).dropDuplicates(
            ["shard", *_PAIR]
        )

    def _hits(
        self, block: _QueryBlock, wave: Column, thresholds: dict[int, int], top: int
    ) -> DataFrame:
        """Return each query's ``top`` documents that meet its score threshold, from each shard in the wave."""
        queries, scoring = block.terms, self.scoring

        def search_shard(postings: pa.Table, pair_rows: pa.Table) -> pa.Table:
            doc_ids, posting_lists = _read_shard(postings, scoring)
            columns = pair_rows.select([*_PAIR, *PairList._fields]).to_pydict().values()
            pair_lists = {
                (lighter, heavier): PairList(*fields)
                for lighter, heavier, *fields in zip(*columns, strict=True)
            }
            hits = [np.zeros((3, 0), np.int64)]
            for item_id, terms in queries.items():
                matched_terms = [term for term in terms if term in posting_lists]
                query_pairs = [
                    pair_lists.get(pair) for pair in pairwise([None, *matched_terms])
                ]
                query_postings = [posting_lists[term] for term in matched_terms]
                rows, scores = find_top_k_candidates(
                    query_postings,
                    query_pairs,
                    len(doc_ids),
                    top,
                    thresholds.get(item_id, 0),
                )
                top_indices = np.lexsort([doc_ids[rows], -scores])[:top]
                hits.append(
                    [
                        np.full(len(top_indices), item_id),
                        doc_ids[rows[top_indices]],
                        scores[top_indices],
                    ]
                )
            return pa.table(list(np.hstack(hits)), ["item_id", "doc_id", "score"])

        adjacent_pairs = pa.Table.from_pylist(
            [dict(zip(_PAIR, pair)) for pair in block.neighbours], _PAIR_LISTS
        )
        lookup_pairs = self.postings.sparkSession.createDataFrame(
            adjacent_pairs.select(_PAIR)
        )
        pair_rows = self.pair_lists.where(wave).join(
            broadcast(lookup_pairs), _PAIR, "left_semi"
        )
        shards = (
            block.lists.where(wave).groupBy("shard").cogroup(pair_rows.groupBy("shard"))
        )
        return shards.applyInArrow(search_shard, _HITS)


def _build_shard_postings(
    batch: pa.RecordBatch, shard: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's document directory, followed by the postings of its terms."""

    def to_record_batch(
        terms: pa.Array, sizes: np.ndarray, postings: np.ndarray
    ) -> pa.RecordBatch:
        occurrences = np.diff(
            lengths_to_offsets(postings[:, 1])[lengths_to_offsets(sizes)]
        )
        columns = (
            np.full(len(terms), shard),
            terms,
            sizes,
            occurrences,
            to_binary(postings, sizes),
        )
        return pa.record_batch(
            list(columns), ["shard", "term", "documents", "occurrences", "postings"]
        )

    texts = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    words = Words.of(
        pa.array([text.translate(_TERM_BYTES) for text in texts], pa.binary())
    )
    directory = np.column_stack([batch["doc_id"].to_numpy(), words.counts])[
        words.counts > 0
    ]
    if not (num_docs := len(directory)):
        return
    term_doc_keys = words.codes.astype(np.int64) * num_docs + np.repeat(
        np.arange(num_docs), directory[:, 1]
    )
    term_doc_keys.sort()
    term_doc_keys, term_freqs = run_length_encode(term_doc_keys)
    codes, doc_freqs = run_length_encode(term_doc_keys // num_docs)
    yield to_record_batch(
        pa.array([_DIRECTORY]),
        np.array([num_docs]),
        directory.astype(_DIRECTORY_ENTRY.base),
    )
    yield to_record_batch(
        words.vocabulary.take(codes),
        doc_freqs,
        np.column_stack([term_doc_keys % num_docs, term_freqs]).astype(_POSTING.base),
    )


def _read_shard(
    postings: pa.Table, scoring: Bm25
) -> tuple[np.ndarray, dict[str, PostingList]]:
    """Decode a shard into its document ids, indexed by row, and its posting lists, keyed by term."""
    is_directory = pc.field("term") == _DIRECTORY
    directory = postings.filter(is_directory)
    terms = postings.filter(~is_directory)
    doc_ids, doc_lengths = from_binary(directory["postings"], _DIRECTORY_ENTRY)[0].T
    entries, sizes = from_binary(terms["postings"], _POSTING)
    rows, term_freqs = np.ascontiguousarray(entries.T, np.int64)
    weights = np.repeat(terms["weight"].to_numpy(), sizes)
    impacts = scoring.impacts(weights, term_freqs, scoring.dampings(doc_lengths)[rows])
    offsets = lengths_to_offsets(sizes)
    max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
    term_ranges = zip(
        terms["term"].to_pylist(), pairwise(offsets.tolist()), max_impacts, strict=True
    )
    return doc_ids, {
        term: PostingList(rows[start:end], impacts[start:end], max_impact)
        for term, (start, end), max_impact in term_ranges
    }


def _build_pair_lists(
    postings: DataFrame, pairs: list[tuple[str, str]], scoring: Bm25
) -> DataFrame:
    def intersect_shard(shard_postings: pa.Table) -> pa.Table:
        shard, (_, posting_lists) = shard_postings["shard"][0].as_py(), _read_shard(
            shard_postings, scoring
        )
        matched_pairs = (
            pair for pair in pairs if all(term in posting_lists for term in pair)
        )
        rows = [
            (shard, *pair, *PairList.of(*map(posting_lists.get, pair), PAIR_LIST_DEPTH))
            for pair in matched_pairs
        ]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_PAIR_LISTS)))

    return postings.groupBy("shard").applyInArrow(
        intersect_shard, from_arrow_schema(_PAIR_LISTS)
    )


def _top_k_per_query(hits: DataFrame, top: int) -> DataFrame:
    """Rank the hits and keep the ``top`` highest-scoring ones per query.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``top`` rows per query.
    """
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= top
    )
