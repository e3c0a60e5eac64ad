"""Corpus pipeline tests. The made-up word "snarf" serves as the toxic term."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from meterflow.sources.scratch import materialize
from tests.llm.corpus import documents, random_words
from tests.support import collect_column

TOXIC, CLEAN = range(20), range(20, 100)
EXACT_COPY, NEAR_COPY, NULL_TEXT, BLANK_TEXT, LONG = range(100, 105)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        " ".join(random_words(rng, 80, 200) + ["snarf"] * 2 * (doc_id in TOXIC))
        for doc_id in range(100)
    ]
    rows = [
        (doc_id, text, "large" if doc_id < 97 else None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (EXACT_COPY, texts[30].replace(" ", ""), "large"),
        (NEAR_COPY, f"{texts[31]} more", "large"),
    ]
    rows += [
        (NULL_TEXT, None, None),
        (BLANK_TEXT, " ", None),
        (LONG, "v1 v2 " * 3000, "long"),
    ]
    documents(spark, [*rows, rows[40], (None, "no id", "large")]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(2, 100)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = materialize(stage(spark, df, data_dir))
    return results


def test_each_filter_drops_only_expected_rows(results):
    id_counts = {
        name: Counter(collect_column(df, "doc_id")) for name, df in results.items()
    }
    assert id_counts["input"] - id_counts["toxicity"] == Counter(TOXIC)
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [EXACT_COPY, NULL_TEXT, 40, None]
    )
    assert id_counts["near_dedup"] == Counter([*CLEAN, BLANK_TEXT, LONG])


def test_intermediate_stages_preserve_schema_and_row_values(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].schema == results["input"].schema
        assert results[name].subtract(results["input"]).isEmpty()


def test_mixing_resamples_sources_and_all_output_is_packed(results):
    copies = Counter(collect_column(results["mixing"], "doc_id"))
    assert [copies[doc_id] for doc_id in (97, 98, 99)] == [3, 3, 3]
    # The small source is capped at 720 words; the two large sources split the rest of the 12,400-word budget 1:2.
    assert sum(copies[doc_id] for doc_id in range(20, 97)) == round(
        (12_400 - 720) / 3 / 80
    )
    assert (
        Counter(collect_column(results["packing"].filter("piece = 0"), "doc_id"))
        == copies
    )
    assert collect_column(
        results["packing"].filter(f"doc_id = {LONG}"), "length", "piece"
    ) == [4096, 4096, 3809]


def test_end_to_end_run_matches_final_stage_output(spark, data_dir, results):
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        results["packing"].collect()
    )


def test_every_stage_handles_empty_input(spark, data_dir, results):
    for name, stage in corpus_pipeline.STAGES:
        output_df = stage(spark, documents(spark, []), data_dir)
        assert (output_df.columns, output_df.collect()) == (results[name].columns, [])
