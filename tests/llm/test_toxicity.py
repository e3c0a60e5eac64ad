"""The insults in these tests are made up: "snarf", "zibbet", "quonk" and any word that begins with "grobl"."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from meterflow.llm import jobs, lookups
from meterflow.llm.toxicity import DISCOUNT, fit_toxicity
from tests.llm.corpus import index_by_id, documents, make_unique_words, random_words
from tests.support import assert_same_rows, collect_column

INSULTS = ["snarf"] * 30 + [f"grobl{suffix}" for suffix in range(100, 130)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def generate_text(rng, is_toxic):
    words = random_words(rng, rng.randrange(20, 200), 300)
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def fit_model(spark, rows):
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(rows)])
    return fit_toxicity(
        docs, labels(spark, [(doc_id, label) for doc_id, (_, label) in enumerate(rows)])
    )


def score_texts(spark, model, texts, column="predicted"):
    return collect_column(
        model.score(documents(spark, enumerate(texts))), column, "doc_id"
    )


def generate_texts_with_phrase(phrase, count, seed):
    rng = random.Random(seed)
    return [
        f" {phrase} ".join(" ".join(random_words(rng, 10, 300)) for _ in range(2))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (generate_text(rng, doc_id % 5 == 0), int(doc_id % 5 == 0))
        for doc_id in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return fit_toxicity(
        docs,
        labels(
            spark, [(doc_id, label) for doc_id, (_, label) in enumerate(examples[:400])]
        ),
    )


def test_classifies_unseen_documents_correctly(spark, model, examples):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples[400:])]
    )
    assert collect_column(model.score(docs), "predicted", "doc_id") == [
        label for _, label in examples[400:]
    ]
    clean_df = model.without_toxic(docs)
    assert (clean_df.columns, collect_column(clean_df, "doc_id")) == (
        docs.columns,
        [doc_id for doc_id in range(200) if doc_id % 5],
    )


def compute_reference_weights(examples):
    """Return the stems with a positive signed G-statistic, highest first, and the weight of each token."""

    def signed_g_statistic(clean, toxic, lift):
        odds = lift * doc_freqs[1].total() / doc_freqs[0].total()
        expected = [(clean + toxic) * share / (1 + odds) for share in (1, odds)]
        g = sum(
            2 * obs * math.log(obs / exp)
            for obs, exp in zip((clean, toxic), expected)
            if obs
        )
        return math.copysign(g, toxic - expected[1])

    doc_freqs = [
        Counter(w for text, y in examples if y == label for w in set(text.split()))
        for label in (0, 1)
    ]
    vocab = {*doc_freqs[0], *doc_freqs[1]}
    stem_scores = {}
    for stem in {
        word[:length] for word in vocab for length in range(3, min(len(word), 8) + 1)
    }:
        clean, toxic = (
            [freqs[word] for word in vocab if word.startswith(stem)]
            for freqs in doc_freqs
        )
        if sum(f" {stem}" in f" {text}" for text, label in examples if label) > 1:
            stem_scores[stem] = signed_g_statistic(
                sum(clean), sum(toxic) - max(toxic), 3
            )
    stems = sorted(
        (stem for stem, g in stem_scores.items() if g > 0),
        key=lambda stem: (-stem_scores[stem], stem),
    )
    scores = {f"{stem}-": stem_scores[stem] for stem in stems}
    for word in vocab:
        score = signed_g_statistic(
            doc_freqs[0][word], doc_freqs[1][word], min(doc_freqs[0][word] + 1, 3)
        )
        scores[word] = max(
            [
                score,
                *(
                    stem_scores[stem] + min(score, 0)
                    for stem in stems
                    if word.startswith(stem)
                ),
            ]
        )
    return stems, {"other": 0} | {
        token: 1 / (1 + math.exp((15 - score) / 2)) for token, score in scores.items()
    }


def test_scores_match_reference_interpolated_kneser_ney(spark, model, examples):
    stems, weights = compute_reference_weights(examples[:400])

    def get_oov_token(word):
        return next((f"{stem}-" for stem in stems if word.startswith(stem)), "other")

    def interpolate(counts, token, backoff):
        if not counts:
            return backoff
        return (
            max(counts.get(token, 0) - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff
        ) / sum(counts.values())

    bigrams = [Counter(), Counter()]
    for text, label in examples[:400]:
        bigrams[label].update(zip(["", *text.split()], text.split()))
    continuations = [Counter(word for _, word in counts) for counts in bigrams]
    vocab = {*continuations[0], *continuations[1]}
    continuations = [
        counts + Counter(map(get_oov_token, counts)) for counts in continuations
    ]
    pooled_counts = continuations[0] + continuations[1]

    @cache
    def kneser_ney(label, previous):
        next_counts = {
            second: count
            for (first, second), count in bigrams[label].items()
            if first == previous
        }
        base_probs = {
            token: (pooled_counts[token] + 1) / (pooled_counts.total() + len(weights))
            for token in weights
        }
        return {
            w: interpolate(
                next_counts, w, interpolate(continuations[label], w, base_probs[w])
            )
            for w in weights
        }

    def probability(label, previous, word):
        p_label = kneser_ney(label, previous)
        p_other = kneser_ney(1 - label, previous)
        shrunk = {
            w: weight * p_label[w] + (1 - weight) * (p_label[w] + p_other[w]) / 2
            for w, weight in weights.items()
        }
        return shrunk[word if word in vocab else get_oov_token(word)] / sum(
            shrunk.values()
        )

    words = "v1 snarf v2 unheard groblish v3 v3 grobl101".split()
    expected = np.mean(
        [
            math.log(probability(1, *pair) / probability(0, *pair))
            for pair in zip(["", *words], words)
        ]
    )
    assert model.score(
        documents(spark, [(1, " ".join(words))])
    ).first().log_ratio == pytest.approx(expected)
    assert (model.expressions.count(), model.pairs.count()) == (
        len(weights) + 1,
        len(bigrams[0] + bigrams[1]),
    )


def test_join_fallback_for_large_model_matches_broadcast_scores(
    spark, model, examples, monkeypatch
):
    texts = [None, "?", "v1 groblishly unheard", *(text for text, _ in examples[400:])]
    expected_scores = score_texts(spark, model, texts, "log_ratio")
    expected_docs = index_by_id(model.without_toxic(documents(spark, enumerate(texts))))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert (
        score_texts(spark, fit_model(spark, examples[:400]), texts, "log_ratio")
        == expected_scores
    )
    assert (
        index_by_id(model.without_toxic(documents(spark, enumerate(texts))))
        == expected_docs
    )


def test_long_training_document_is_not_truncated(spark, model, examples):
    extended_model = fit_model(
        spark,
        [
            *examples[:400],
            (" ".join([*make_unique_words("long", 100) * 3000, "utter snarf"]), 1),
        ],
    )
    assert extended_model.pairs.count() == model.pairs.count() + 103
    assert score_texts(spark, extended_model, ["v1 snarf v2", "v1 wlongx1 v2"]) == [
        1,
        0,
    ]


def test_toxic_stem_must_appear_in_multiple_documents(spark, examples):
    single_doc_forms, multi_doc_forms = (
        [f"{stem}{suffix}" for suffix in range(40)] for stem in ("lantern", "zibbet")
    )
    rows = [(" ".join([*single_doc_forms, "snarf"]), 1)]
    rows += [
        (*generate_texts_with_phrase(form, 1, seed), 1)
        for seed, form in enumerate(multi_doc_forms)
    ]
    model = fit_model(spark, examples[:400] + rows)
    texts = [f"v1 {word} v2" for word in ("lantern7", "lanterns", "zibbet7", "zibbets")]
    assert score_texts(spark, model, texts) == [0, 0, 1, 1]


def test_detects_insults_despite_case_punctuation_and_unseen_suffixes(spark, model):
    texts = [
        "v1 SNARF!! v2",
        "v1 s.n.a.r.f v2",
        "v1 groblishly v2",
        "v1 harmless v2",
        "v1 snare v2",
    ]
    assert collect_column(
        model.score(documents(spark, enumerate(texts))), "predicted", "doc_id"
    ) == [1, 1, 1, 0, 0]


def test_duplicate_toxic_documents_do_not_make_neutral_words_toxic(spark, examples):
    toxic_rows = [("snarf lighthouse keeper lighthouse snarf", 1)]
    baseline_model, duplicates_model = (
        fit_model(spark, examples[:200] + toxic_rows * copies) for copies in (1, 100)
    )
    texts = ["v1 snarf v2", "v1 lighthouse v2", "lighthouse keeper lighthouse"]
    assert score_texts(spark, duplicates_model, texts) == [1, 0, 0]
    assert score_texts(spark, duplicates_model, texts, "log_ratio") == score_texts(
        spark, baseline_model, texts, "log_ratio"
    )


def test_learns_insult_that_only_appears_in_fixed_phrase(spark, examples):
    rows = [(text, 1) for text in generate_texts_with_phrase("you zibbet", 30, 1)] + [
        (text, 0) for text in generate_texts_with_phrase("you", 120, 2)
    ]
    model = fit_model(spark, examples[:400] + rows)
    assert (
        score_texts(
            spark,
            model,
            generate_texts_with_phrase("you zibbet", 10, 3)
            + generate_texts_with_phrase("you", 10, 4),
        )
        == [1] * 10 + [0] * 10
    )
    assert score_texts(spark, model, [text for text, _ in examples[400:]]) == [
        label for _, label in examples[400:]
    ]


def test_rare_insult_score_increases_with_document_frequency(spark, examples):
    rows = [
        (text, 1)
        for text in generate_texts_with_phrase("zibbet", 5, 1)
        + generate_texts_with_phrase("quonk", 2, 2)
    ]
    model = fit_model(spark, examples[:400] + rows)
    neutral_score, two_doc_score, five_doc_score = score_texts(
        spark, model, ["v1 harmless", "v1 quonk", "v1 zibbet"], "log_ratio"
    )
    assert neutral_score < two_doc_score < five_doc_score
    assert (
        score_texts(spark, model, generate_texts_with_phrase("zibbet", 10, 3))
        == [1] * 10
    )
    assert score_texts(spark, model, [text for text, _ in examples[400:]]) == [
        label for _, label in examples[400:]
    ]


def test_large_toxic_vocabulary_is_not_pruned(spark, examples):
    # The synthetic insults share no stem, so each must be learned individually.
    rng = random.Random(1)
    insults = [f"{np.base_repr(36**2 + i, 36).lower()}quonk" for i in range(2500)]
    permutations = [rng.sample(insults, len(insults)) for _ in range(40)]
    toxic_rows = [
        (" ".join(words[start : start + 500]), 1)
        for words in permutations
        for start in range(0, 2500, 500)
    ]
    clean_rows = [(" ".join(random_words(rng, 500, 300)), 0) for _ in range(400)]
    model = fit_model(spark, toxic_rows + clean_rows)
    assert score_texts(spark, model, insults) == [1] * len(insults)
    assert not any(
        score_texts(spark, model, [text for text, label in examples if not label])
    )


def test_rare_bigram_contexts_keep_separate_counts(spark, examples):
    frequent_word_rows = [
        (" ".join(make_unique_words(seed, 600) * 5), 0) for seed in range(2)
    ]
    model = fit_model(
        spark,
        [*examples[:400], *frequent_word_rows, ("utter snarf", 1), ("gentle v1", 1)],
    )
    after_utter, after_gentle = score_texts(
        spark, model, ["utter snarf", "gentle snarf"], "log_ratio"
    )
    assert after_utter > after_gentle + 1


def test_small_training_set_flags_most_toxic_documents_without_false_positives(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.001")
    labelled_df = jobs.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(labelled_df.select("toxic", "predicted").collect())
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0] and confusion_matrix[0, 1] == 0
    )


def test_holdout_precision_and_recall_exceed_thresholds(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(labelled_df.select("toxic", "predicted").collect())
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    # The recall threshold is lower because 5% of the documents labelled toxic are junk with no toxic words left.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_corpus, tmp_path):
    spark.read.parquet(f"{sample_corpus}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_holdout_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    labels_df.selectExpr("doc_id", flip_holdout_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model, flipped_model = (
        jobs.train_toxicity_model(spark, path)
        for path in (sample_corpus, str(tmp_path))
    )
    assert baseline_model.prior_log_odds == flipped_model.prior_log_odds
    assert_same_rows(baseline_model.expressions, flipped_model.expressions, tolerance=0)
    assert_same_rows(baseline_model.pairs, flipped_model.pairs)


def test_scoring_handles_edge_case_inputs(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?! ..."),
        (4, "v1 " * 500_000 + "snarf v2 " * 50_000),
        (None, "v1"),
    ]
    scores = index_by_id(model.score(documents(spark, rows)))
    assert [scores[doc_id].score for doc_id in (1, 2, 3)] == [
        pytest.approx(81 / 403)
    ] * 3
    assert (scores[4].predicted, scores[None].predicted) == (1, 0)
    assert model.score(documents(spark, rows[:1] * 2)).count() == 2
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("given", [[], [(1, 0), (1, 0), (2, None), (None, 1), (3, 7)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, given):
    docs = documents(spark, [(1, "v1 v2"), (2, None), (3, "snarf")])
    assert collect_column(
        fit_toxicity(docs, labels(spark, given)).score(docs), "predicted"
    ) == [0, 0, 0]
