import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, when

from meterflow.llm.mixing import assign_cyclic_weights, mix_sources, prose_ratio
from tests.llm.corpus import index_by_id, documents, uses_python_udf
from tests.support import collect_column


def weights(spark, source_weights):
    rows = [(source, float(weight)) for source, weight in source_weights]
    return spark.createDataFrame(rows, "source string, weight double")


def compute_reference_targets(sizes, source_weights):
    targets, budget, uncapped = {}, sum(sizes.values()), dict(source_weights)
    while True:
        allocations = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del uncapped[source]


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(0)
    sources = (
        ["Z"] * 1500
        + ["a"] * 2
        + ["b"] * 195
        + ["￿"] * 150
        + ["😀"] * 120
        + [None] * 400
        + [""] * 90
    )
    return [
        (doc_id, "word " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]


def test_weights_cycle_in_code_point_order_with_null_last(
    spark, uneven_rows, many_partitions
):
    source_weights = dict(
        assign_cyclic_weights(documents(spark, uneven_rows), [1, 2, 3]).collect()
    )
    assert source_weights == {"": 1, "Z": 2, "a": 3, "b": 1, "￿": 2, "😀": 3, None: 1}


def test_sources_approximate_capped_targets_with_full_and_partial_epochs(
    spark, uneven_rows, many_partitions
):
    source_weights = {"": 1, "Z": 2, "a": 3, "b": 3, "￿": 1, "😀": 2, None: 1}
    mixed_df = mix_sources(
        documents(spark, uneven_rows), weights(spark, source_weights.items())
    )
    rows_by_id = index_by_id(mixed_df)
    sizes = Counter()
    for doc_id, text, source in uneven_rows:
        assert rows_by_id[doc_id].size == len(text.split())
        sizes[source] += len(text.split())
    for source, target in compute_reference_targets(sizes, source_weights).items():
        rows = [row for row in rows_by_id.values() if row.source == source]
        assert [(row.source_size, row.target) for row in rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(rows)
        assert abs(sum(row.taken for row in rows) - target) <= 20
        assert all(
            row.taken == row.copies * row.size
            and abs(row.copies - target / sizes[source]) < 1
            for row in rows
        )
    assert not uses_python_udf(mixed_df)
    reordered_df = documents(spark, uneven_rows[::-1]).coalesce(1)
    assert (
        index_by_id(mix_sources(reordered_df, weights(spark, source_weights.items())))
        == rows_by_id
    )


def test_sampling_matches_reference_and_breaks_ties_by_id(
    spark, uneven_rows, many_partitions
):
    def sort_key(doc_id, source):
        hashed = xxhash.xxh64_intdigest(
            bytes(4), xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        return (
            -math.log(((hashed >> 11) + 1) / 2**53)
            / (math.inf if source == "Z" else 1 + doc_id % 5),
            doc_id,
        )

    source_weights = {"": 1, "Z": 2, "a": 3, "b": 1, "\uffff": 1, "😀": 2, None: 1}
    sizes = Counter()
    expected = {}
    for _, text, source in uneven_rows:
        sizes[source] += len(text.split())
    for source, target in compute_reference_targets(sizes, source_weights).items():
        epochs, remaining = divmod(target, sizes[source])
        for (_, doc_id), text in sorted(
            (sort_key(doc_id, src), text)
            for doc_id, text, src in uneven_rows
            if src == source
        ):
            expected[doc_id] = epochs + (len(text.split()) / 2 < remaining)
            remaining -= len(text.split())

    quality = when(col("source") == "Z", math.inf).otherwise(1 + col("doc_id") % 5)
    mixed_df = mix_sources(
        documents(spark, uneven_rows),
        weights(spark, source_weights.items()),
        quality=quality,
    )
    assert dict(mixed_df.select("doc_id", "copies").collect()) == expected


def test_sampling_probability_within_pair_is_proportional_to_quality(spark):
    docs_df = documents(
        spark, [(doc_id, "word", str(doc_id // 2)) for doc_id in range(4000)]
    )
    mixed_df = mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, [1]),
        budget_share=0.5,
        quality=1 + col("doc_id") % 2 * 3,
    )
    sampled_ids = collect_column(mixed_df.filter("copies = 1"), "doc_id")
    assert [doc_id // 2 for doc_id in sampled_ids] == list(range(2000))
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 2000 == pytest.approx(
        4 / 5, abs=0.035
    )


def test_prose_has_higher_default_quality_than_symbols(spark):
    docs_df = documents(spark, enumerate(["Ein grünes Blatt", "ab##", "$$$", ""]))
    assert collect_column(
        docs_df.withColumn("share", prose_ratio(col("text"))), "share", "doc_id"
    ) == [1, 0.5, 0, None]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, "", "blank"),
        (3, "$ $", None),
        (3, "$ $", None),
        (None, "no id", None),
    ]
    rows += [(4, "word " * 300_000, "unused")]
    mixed_df = mix_sources(
        documents(spark, rows),
        weights(spark, [("blank", 1), (None, 1), ("unused", "nan")]),
    )
    assert sorted(row[:5] for row in mixed_df.collect()) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 2, 6, 6),
        (4, 300_000, 300_000, 0, 0),
    ]
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []
