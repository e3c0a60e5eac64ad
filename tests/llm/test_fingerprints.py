import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from meterflow.llm import fingerprints
from meterflow.llm.fingerprints import SAMPLES, likeness, weighted_fingerprints
from tests.llm.corpus import (
    index_by_id,
    documents,
    make_unique_words,
    random_words,
    uses_python_udf,
)
from tests.support import collect_column


def generalised_jaccard(left, right):
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def compute_similarities(spark, pairs):
    fingerprints_df = weighted_fingerprints(
        documents(spark, enumerate(text for pair in pairs for text in pair))
    )
    by_pair = fingerprints_df.groupBy(floor(col("doc_id") / 2).alias("pair"))
    return collect_column(
        by_pair.agg(
            likeness(F.min("fingerprint"), F.max("fingerprint")).alias("likeness")
        ),
        "likeness",
        "pair",
    )


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ([1], [3]),
        ([40], [50]),
        ([1, 1, 0], [0, 1, 1]),
        ([9, 1, 4, 0, 2], [2, 6, 4, 3, 1]),
        ([1] * 300, [2] * 150),
    ],
)
def test_collision_rate_matches_generalised_jaccard_similarity(spark, ours, theirs):
    def make_text(seed, weights):
        return " ".join(
            " ".join([word] * weight)
            for word, weight in zip(make_unique_words(seed, len(weights)), weights)
        )

    pairs = [(make_text(seed, ours), make_text(seed, theirs)) for seed in range(150)]
    similarity = generalised_jaccard(*pairs[0])
    estimates = compute_similarities(spark, pairs)
    expected_std = np.sqrt(similarity * (1 - similarity) / SAMPLES)
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=4 * expected_std / np.sqrt(len(pairs))
    )
    assert np.std(estimates) == pytest.approx(expected_std, rel=0.25)


def plain_fingerprint(text):
    """Run Ioffe's consistent weighted sampling without pruning, returning (term, level) pairs instead of hashes."""

    def hash_int64(value):
        return xxhash.xxh64_intdigest((value % 2**64).to_bytes(8, "little"), 42)

    def draw_sample(word, weight, sample):
        seed = (
            xxhash.xxh64_intdigest(bytes(4), xxhash.xxh64_intdigest(word.encode(), 42))
            ^ sample
        )
        bits = (
            (hash_int64(~seed), 32),
            (hash_int64(seed) >> 32, 32),
            (hash_int64(seed) >> 16, 16),
            (hash_int64(seed), 16),
        )
        u1, u2, u3, u4 = ((value % 2**width + 0.5) / 2**width for value, width in bits)
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        level = math.floor(math.log(weight) / r + beta)
        return c / math.exp(r * (level - beta + 1)), word, level

    weights = Counter(text.split())
    return [
        min(draw_sample(*item, sample) for item in weights.items())[1:]
        for sample in range(SAMPLES)
    ]


@pytest.mark.parametrize("leading_terms", [1, fingerprints._LEADING_TERMS])
def test_pruning_selects_same_samples_as_reference(spark, monkeypatch, leading_terms):
    monkeypatch.setattr(fingerprints, "_LEADING_TERMS", leading_terms)
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, size, 60)) for size in range(1, 600, 25)]
    texts += [" ".join(make_unique_words(0, size)) for size in (200, 300)] + [
        "v1 " * 5000 + "v2"
    ]
    rows_by_id = index_by_id(
        weighted_fingerprints(documents(spark, enumerate([*texts, ""])))
    )
    references = [*map(plain_fingerprint, texts), [None] * SAMPLES]
    for sample in range(SAMPLES):
        pairs = {
            (rows_by_id[doc_id].fingerprint[8 * sample :][:8], ref[sample])
            for doc_id, ref in enumerate(references)
        }
        assert (
            len(pairs)
            == len({actual for actual, _ in pairs})
            == len({expected for _, expected in pairs})
        )


def test_long_text_is_not_truncated(spark):
    prefix = make_unique_words("start", 50_000)
    (similarity,) = compute_similarities(
        spark, [[" ".join(prefix + make_unique_words(seed, 50_000)) for seed in "ab"]]
    )
    assert similarity == pytest.approx(1 / 3, abs=0.2)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "b a a"),
        (4, "b a a"),
        (5, "a\nb  a"),
        (None, "a b"),
    ]
    fingerprints_df = weighted_fingerprints(documents(spark, rows))
    by_id = {
        doc_id: row.fingerprint for doc_id, row in index_by_id(fingerprints_df).items()
    }
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4] == by_id[5] != by_id[None]
    assert {len(fingerprint) for fingerprint in by_id.values()} == {8 * SAMPLES}
    assert not uses_python_udf(fingerprints_df)
    assert weighted_fingerprints(documents(spark, [])).collect() == []
