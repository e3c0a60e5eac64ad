import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import repeats
from meterflow.llm.arrays import lengths_to_offsets
from meterflow.llm.fm_index import FmIndex, WaveletTree
from meterflow.llm.repeats import remove_repeats
from tests.llm.corpus import documents, make_unique_words, random_words


def passages(alphabet_size):
    return st.lists(
        st.lists(st.integers(0, alphabet_size - 1), max_size=40), min_size=1, max_size=6
    )


def flatten_with_offsets(lists):
    return np.array(
        [code for codes in lists for code in codes], np.int64
    ), lengths_to_offsets([len(codes) for codes in lists])


@settings(max_examples=150, deadline=None, database=None)
@given(passages(3), passages(4), st.integers(1, 3))
def test_matching_statistics_equal_brute_force(indexed, queries, min_occurrences):
    indexed = [*indexed, [0, 1, 2]]
    occurrences = Counter(
        tuple(codes[a:b])
        for codes in indexed
        for b in range(len(codes) + 1)
        for a in range(b)
    )
    queries = [*queries, *indexed]
    expected = [
        sum(
            occurrences[tuple(codes[start:end])] >= min_occurrences
            for end in range(start + 1, len(codes) + 1)
        )
        for codes in queries
        for start in range(len(codes))
    ]
    actual = FmIndex(*flatten_with_offsets(indexed)).matching_statistics(
        *flatten_with_offsets(queries), np.full(len(queries), min_occurrences)
    )
    assert actual.tolist() == expected


def test_wavelet_tree_has_correct_ranks_and_near_entropy_size():
    rng = np.random.default_rng(0)
    _, sequence, counts = np.unique(
        rng.zipf(1.5, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, len(sequence) + 1, (2, 300))
    expected = [
        [(sequence[:end] == symbol).sum() for symbol, end in zip(symbols, ends)]
        for ends in positions
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    assert (
        tree.bits.words.nbytes * 8
        < entropy + len(sequence)
        < 0.6 * len(sequence) * np.log2(len(counts))
    )


def assert_equals_brute_force(spark, rows, window, **options):
    texts = [
        (doc_id, [word.decode() for word in (text or "").encode().split()])
        for doc_id, text in rows
    ]

    def get_ngrams(words):
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for _, words in texts for ngram in get_ngrams(words))
    expected = Counter()
    for doc_id, words in texts:
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = frozenset(
            start + offset for start in starts for offset in range(window)
        )
        cleaned_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected[doc_id, len(words), len(removed), removed, cleaned_text] += 1
    actual = remove_repeats(documents(spark, rows), window, **options).collect()
    assert expected == Counter(
        (
            *row[:3],
            frozenset(
                start + offset
                for start, length in row.removed
                for offset in range(length)
            ),
            row.text,
        )
        for row in actual
    )
    return {row.doc_id: row for row in actual}


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 4000), (5, 6), (13, 2), (35, 50)]
)
def test_remove_repeats_matches_brute_force(spark, many_partitions, window, vocabulary):
    rng = random.Random(window)
    texts = [random_words(rng, rng.randrange(150), vocabulary) for _ in range(60)]
    for _ in range(30):
        source = rng.choice(texts)
        target = rng.choice(texts)
        start = rng.randrange(40)
        target[start:start] = source[start : start + rng.randrange(30, 60)]
    rows = list(enumerate(map(" ".join, texts)))
    actual = assert_equals_brute_force(
        spark, rows, window, passages_per_shard=50
    ).values()
    assert 0 < sum(row.n_removed for row in actual) < sum(row.n_words for row in actual)


def test_removes_only_repeats_of_at_least_window_length(spark):
    full_window = make_unique_words("enough", 35)
    too_short = make_unique_words("few", 34)
    rows = [
        (doc_id, " ".join([f"a{doc_id}", *full_window, f"b{doc_id}", *too_short]))
        for doc_id in range(2)
    ]
    assert assert_equals_brute_force(spark, rows, 35)[0].removed == [(1, 35)]


def test_windows_around_frequent_phrase_are_sharded_by_content(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_TEXTS_PER_PROBE", 1)
    captured = []
    original_fn = repeats._with_repeated_anchor
    monkeypatch.setattr(
        repeats,
        "_with_repeated_anchor",
        lambda df: captured.append(original_fn(df)) or captured[0],
    )
    phrase = make_unique_words("stock", 30)
    texts = [
        make_unique_words(f"before{i % 280}", 20)
        + phrase
        + make_unique_words(f"after{i}", 20)
        for i in range(300)
    ]
    assert_equals_brute_force(
        spark, list(enumerate(map(" ".join, texts))), 35, passages_per_shard=200
    )
    assert (
        captured[0]
        .select("anchor", "content")
        .distinct()
        .groupBy("anchor")
        .count()
        .filter("count > 20")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    repeated = " ".join(make_unique_words("row", 40))
    long_doc = make_unique_words("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, repeated),
        (4, repeated),
        (4, "same id"),
        (None, "no\tid  é"),
    ]
    rows += [
        (None, "ha " * 36),
        (5, "ho " * 35),
        (6, " ".join(long_doc + long_doc[:50])),
        (7, repeated.upper()),
    ]
    assert assert_equals_brute_force(spark, rows, 35)[6].removed == [
        (0, 50),
        (100_000, 50),
    ]
    assert_equals_brute_force(spark, rows[:3], 35)
    assert_equals_brute_force(spark, [], 35)


def test_texts_are_shuffled_once(spark, sample_corpus, many_partitions):
    cleaned_df = remove_repeats(
        spark.read.parquet(f"{sample_corpus}/documents.parquet")
    )
    cleaned_df.collect()
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert any(
        "ReusedExchange" in line and "text#" in line for line in final_plan.splitlines()
    )
