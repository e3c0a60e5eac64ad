import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache, reduce
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterflow.llm import alignment, jobs, lookups
from meterflow.llm.alignment import TokenAligner
from meterflow.llm.fragments import Fragment, Tokens, build_fragments
from tests.llm.corpus import documents

# Synthetic text fragments that exercise word, byte and special-token boundaries.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1f",
    "\x00",
    "'s",
    "'",
    "à",
    "😀",
    "漢字",
    "ﬁ",
    "7",
]
EDGE_CASE_FRAGMENTS += [
    "word",
    "Straße",
    ".",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<0x41>",
    "é",
    "﻿",
    "�",
    "aaaaaaaa",
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner(*map(tokenizer_path, jobs.ALIGNED_TOKENIZER_FILES))


@cache
def libraries():
    a_file, b_file = (
        str(tokenizer_path(name)) for name in jobs.ALIGNED_TOKENIZER_FILES
    )
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_file)


def align_whole_text(text):
    """Return alignment groups and linked token id pairs, encoding the full text in one call per tokenizer."""
    a_tokenizer, b_tokenizer = libraries()
    b_ids = b_tokenizer.encode(text or "")
    pieces = [(token, b_tokenizer.id_to_piece(token)) for token in b_ids]
    b_bytes = [
        (
            bytes([int(p[1:-1], 16)])
            if b_tokenizer.is_byte(token)
            else p.replace("▁", " ").encode()
        )
        for token, p in pieces
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    byte_to_token = (
        [index for index, token in enumerate(side) for _ in token]
        for side in (encoded.tokens, b_bytes)
    )
    links = sorted(set(zip(*byte_to_token, strict=True)))
    starts = [
        curr
        for prev, curr in pairwise([(-1, -1), *links])
        if curr[0] > prev[0] and curr[1] > prev[1]
    ]
    boundaries = pairwise([*starts, (len(a_ids), len(b_ids))])
    groups = [
        (a_ids[start[0] : end[0]], b_ids[start[1] : end[1]])
        for start, end in boundaries
    ]
    return groups, [(a_ids[a_index], b_ids[b_index]) for a_index, b_index in links]


def brute_force_alignment_stats(rows):
    aligned = [(doc_id, *align_whole_text(text)) for doc_id, text in rows]
    counts = Counter(pair for _, _, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return Counter(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, groups, links in aligned
    )


def collect_alignment_stats(spark, aligner, rows, **align_kwargs):
    alignments_df = aligner.align(documents(spark, rows), **align_kwargs)
    return Counter(
        map(
            tuple,
            aligner.describe(
                alignments_df, aligner.link_counts(alignments_df)
            ).collect(),
        )
    )


def generate_edge_case_texts(count, fragment_limit):
    rng = random.Random(count)
    return [
        (
            doc_id,
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit))),
        )
        for doc_id in range(count)
    ]


@given(
    *[st.sets(st.integers(1, 29))] * 2,
    st.lists(st.integers(0, 30), min_size=2, max_size=2),
)
def test_fragment_merge_obeys_monoid_laws_and_matches_full_range(
    a_ends, b_ends, split_points
):
    a, b = (
        Tokens(np.arange(len(ends) + 1), np.array([*sorted(ends), 30]))
        for ends in (a_ends, b_ends)
    )
    left, middle, right, whole = build_fragments(
        a, b, np.array([*pairwise([0, *sorted(split_points), 30]), (0, 30)])
    )
    merged = [
        left.then(middle).then(right),
        left.then(middle.then(right)),
        Fragment().then(whole).then(Fragment()),
    ]
    assert {fragment.to_row() for fragment in merged} == {whole.to_row()}


def test_group_can_span_multiple_fragments():
    a, b = (
        Tokens(np.arange(len(sizes)), np.array([*accumulate(sizes)]))
        for sizes in ([1, 2, 2, 2], [1, 1, 2, 2, 1])
    )
    fragments = list(build_fragments(a, b, np.array([(0, 2), (2, 5), (5, 7)])))
    assert [fragment.sizes.tolist() for fragment in fragments] == [
        [[1, 1], [0, 1]],
        [[2, 1]],
        [[1, 2], [0, 0]],
    ]
    assert reduce(Fragment.then, fragments).sizes.tolist() == [[1, 1], [3, 4], [0, 0]]


def test_per_word_encoding_matches_full_text_encoding(spark, aligner):
    rows = generate_edge_case_texts(3000, 14)
    assert collect_alignment_stats(spark, aligner, rows) == brute_force_alignment_stats(
        rows
    )


def test_deep_merge_tree_without_broadcast_matches_brute_force(
    spark, aligner, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    rows = [
        *generate_edge_case_texts(60, 30),
        (60, "fine until the very end ▁"),
        (61, "a" * 100),
    ]
    assert collect_alignment_stats(
        spark, aligner, rows, chunk_bytes=5, fan_in=3
    ) == brute_force_alignment_stats(rows)


def test_long_text_alignment_is_distributed_across_tasks(
    spark, aligner, many_partitions, monkeypatch
):
    original_join = alignment._join_neighbours
    partition_counts = []

    def join_spy(df, *args):
        partition_counts.append(
            None
            if partition_counts
            else df.select(spark_partition_id()).distinct().count()
        )
        return original_join(df, *args)

    monkeypatch.setattr(alignment, "_join_neighbours", join_spy)
    rows = [(1, " ".join(f"wörd{i}" for i in range(60_000)))]
    assert collect_alignment_stats(spark, aligner, rows) == brute_force_alignment_stats(
        rows
    )
    assert len(partition_counts) == 2 and partition_counts[0] > 4


def test_handles_edge_case_rows(spark, aligner):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a ▁ b"),
        (5, "twice "),
        (5, "twice "),
        (None, "twice"),
    ]
    rows.append((6, "x" * 70_000))
    assert collect_alignment_stats(spark, aligner, rows) == brute_force_alignment_stats(
        rows
    )
    assert collect_alignment_stats(spark, aligner, []) == Counter()


def test_rejects_tokenizer_that_drops_spaces():
    with pytest.raises(ValueError, match="spaces"):
        TokenAligner(
            tokenizer_path(jobs.TOKENIZER_FILE),
            tokenizer_path(jobs.ALIGNED_TOKENIZER_FILES[1]),
        )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_corpus):
    table = pq.read_table(
        f"{sample_corpus}/documents.parquet", columns=["doc_id", "text"]
    )
    stats = brute_force_alignment_stats(zip(*table.to_pydict().values()))
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in stats
    ]
    assert sorted(
        map(tuple, jobs.token_alignments(spark, sample_corpus).collect())
    ) == sorted(expected)
