import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterflow.llm import search
from meterflow.llm.max_score import (
    PairList,
    PostingList,
    find_top_k_candidates,
    prefix_bounds,
)
from meterflow.llm.search import LexicalIndex
from tests.llm.corpus import documents

IMPACT_MATRICES = st.lists(
    st.lists(st.integers(0, 6), min_size=12, max_size=12).filter(any),
    min_size=1,
    max_size=7,
)


def make_queries(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def run_search(index, spark, queries, top_k):
    return sorted(
        map(tuple, index.search(make_queries(spark, queries), top_k).collect())
    )


def brute_force_search(docs, queries, top_k):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def compute_score(tf, query_terms):
        length_norm = 50 + 50 * tf.total() * len(doc_tfs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            w * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))
            for term, w in idf.items()
        )

    doc_tfs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(term for _, tf in doc_tfs for term in tf)
    results = []
    for item_id in sorted({item_id for item_id, _ in queries} - {None}):
        query_terms = {
            term
            for query_id, text in queries
            if query_id == item_id
            for term in tokenize(text)
        }
        top_hits = sorted(
            (-compute_score(tf, query_terms), doc_id) for doc_id, tf in doc_tfs
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_hits, 1)
            if neg_score
        ]
    return results


def generate_texts(seed, count, length_limit):
    rng = random.Random(seed)

    def generate_text():
        return " ".join(
            f"t{int(rng.paretovariate(0.4))}"
            for _ in range(rng.randrange(1, length_limit))
        )

    return [(text_id, generate_text()) for text_id in range(count)]


def build_posting_lists(impacts):
    posting_lists = [
        PostingList(np.flatnonzero(row), row[row > 0], row.max()) for row in impacts
    ]
    return posting_lists, [
        None,
        *(PairList.of(*pair, depth=3) for pair in pairwise(posting_lists)),
    ]


@given(IMPACT_MATRICES)
def test_pair_bounds_are_valid_and_no_looser_than_single_term_bounds(matrix):
    impacts = np.array(matrix)
    bounds = prefix_bounds(*build_posting_lists(impacts))[1:]
    assert (impacts.cumsum(axis=0).max(axis=1) <= bounds).all() and (
        bounds <= impacts.max(axis=1).cumsum()
    ).all()


@given(IMPACT_MATRICES, st.integers(1, 5), st.integers(0, 25))
def test_top_k_candidates_include_all_ties(matrix, top_k, min_score):
    impacts = np.array(matrix)
    scores = impacts.sum(axis=0)
    rows, candidate_scores = find_top_k_candidates(
        *build_posting_lists(impacts), len(scores), top_k, min_score
    )
    assert (candidate_scores == scores[rows]).all()
    assert set(rows) >= set(
        np.flatnonzero(scores >= max(np.sort(scores)[-top_k], min_score, 1))
    )


def test_pair_bounds_allow_more_pruning_than_single_term_bounds():
    lists, pairs = build_posting_lists(
        np.array(
            [[5, 0, 1, 0], [0, 5, 1, 0], [6, 0, 0, 1], [0, 6, 0, 1], [0, 0, 20, 0]]
        )
    )
    assert prefix_bounds(lists, [None] * 5) == [0, 5, 10, 16, 22, 42]
    assert prefix_bounds(lists, pairs) == [0, 5, 5, 11, 11, 31]


def test_sharded_multi_block_search_matches_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(search, "TERMS_PER_BLOCK", 150)
    docs = generate_texts(0, 900, 80)
    queries = generate_texts(1, 30, 20)
    index = LexicalIndex.build(documents(spark, docs).repartition(7), shard_bytes=9000)
    pair_index = index.with_pair_lists(make_queries(spark, queries[:20]))
    assert pair_index.pair_lists.select("shard").distinct().count() > 14
    assert (
        run_search(pair_index, spark, queries, 7)
        == run_search(index, spark, queries, 7)
        == brute_force_search(docs, queries, 7)
    )


def test_breaks_ties_between_duplicates_by_smallest_doc_id(spark):
    docs = [
        (1000 - i, "needle thread" if i % 3 == 0 else f"hay {i}") for i in range(900)
    ]
    index = LexicalIndex.build(documents(spark, docs).repartition(9), shard_bytes=500)
    assert run_search(index, spark, [(1, "Needle")], 5) == brute_force_search(
        docs, [(1, "needle")], 5
    )


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (4, "hay " * 500_000 + "Needle"),
        (5, "ÉTÉ été x a_b\x00c 42"),
    ]
    docs += [(6, "twice hay"), (6, "twice hay"), (None, "needle")]
    queries = [
        (1, "NEEDLE needle"),
        (2, None),
        (3, "unknown"),
        (4, "été"),
        (5, "ÉtÉ"),
        (6, "b"),
        (6, "twice 42"),
    ]
    queries += [(None, "hay"), (7, "hay " * 100_000)]
    index = LexicalIndex.build(documents(spark, docs)).with_pair_lists(
        make_queries(spark, queries)
    )
    assert run_search(index, spark, queries, 50) == brute_force_search(
        docs, queries, 50
    )
    assert (
        run_search(index, spark, [], 50)
        == run_search(index, spark, [(1, "unknown")], 50)
        == []
    )
    assert (
        run_search(
            LexicalIndex.build(documents(spark, [])).with_pair_lists(
                make_queries(spark, queries)
            ),
            spark,
            queries,
            5,
        )
        == []
    )
    with pytest.raises(ValueError, match="top"):
        index.search(make_queries(spark, queries), 0)
