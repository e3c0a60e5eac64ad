"""Toxicity scoring with two class-conditional Kneser-Ney bigram models (Kneser and Ney 1995).

One model is trained on toxic documents and the other on ordinary ones. Each interpolates three levels: its own
discounted bigram counts, its own discounted continuation counts, and continuation counts pooled across both classes.
An expression that is rare or unseen in one class is therefore smoothed with counts from the other. *Expressions* are
the vocabulary entries: all training words, stems (prefixes) that cover unseen word forms, and one fallback entry for
all other out-of-vocabulary (OOV) words.

A few words can make a document toxic, and noise from its hundreds of other words would outweigh that signal. Both
models are therefore shrunk towards their mean, per expression. The more distinct texts associate a word or its stem
with the toxic class, the less shrinkage is applied.

Spark builds and stores the models as two tables, which are looked up with ``lookups.map_with_tables`` when scoring.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    least,
    left,
    lit,
    log,
    rint,
    shiftleft,
    signum,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterflow.llm.arrays import run_length_encode
from meterflow.llm.documents import document_id, text_or_empty
from meterflow.llm.lookups import KeyedTable, lookup_join, map_with_tables
from meterflow.llm.words import Words, bounded_slices
from meterflow.sources.scratch import keeps_only_result, materialize

# Class names, indexed by label.
CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
STEM_LENGTHS = range(3, 9)
# Evidence is the G statistic for an expression being more than MIN_LIFT times as frequent in toxic texts. At
# HALF_WEIGHT_G (about p = 0.0001), half of the difference between the models is retained.
MIN_LIFT, HALF_WEIGHT_G = 3, 15
# Scores are posterior probabilities normalized to a document length of this many words.
NORMAL_LENGTH = 200

# Suffix that marks a stem. On its own, it is the fallback expression for words with no known stem.
_STEM_MARKER = "-"
# Start-of-text token, used as the context of a text's first word.
_START_TOKEN = ""
# This seed makes xxhash match Spark's xxhash64.
_HASH_SEED = 42


@dataclass(frozen=True)
class ToxicityModel:
    """The bigram models for both classes, and the prior log odds that a document is toxic.

    ``expressions`` is keyed by the hash of the expression. It stores the ``evidence``, the ``weight`` (the fraction of
    the difference between the models that is retained) and the ``<class>_unigram`` probability. For the expression as
    a context, it stores the total (``<class>_total``) and distinct (``<class>_types``) counts of following words, and
    the ``surplus``: the probability mass that shrinkage moves from the ordinary to the toxic model. ``pairs`` stores
    the bigram counts per class.
    """

    expressions: DataFrame
    pairs: DataFrame
    prior_log_odds: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``log_ratio`` for each row.

        ``log_ratio`` is the toxic minus the ordinary log-likelihood per word, computed from the row's full text
        only. A text that is null or has no words gets a log ratio of 0, so its score equals the prior. Ids may be
        null or duplicated, other columns are ignored, and empty input returns no rows.
        """
        scored = self._with_log_ratios(
            docs.select(document_id(), text_or_empty()),
            lambda rows, log_ratios: pa.record_batch(
                {"doc_id": rows["doc_id"], "log_ratio": log_ratios}
            ),
            "doc_id long, log_ratio double",
        )
        score = 1 / (1 + exp(-self.prior_log_odds - NORMAL_LENGTH * col("log_ratio")))
        return scored.select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "log_ratio",
        )

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows of ``docs`` that ``score`` predicts to be toxic, preserving all columns."""
        threshold = -self.prior_log_odds / NORMAL_LENGTH
        return self._with_log_ratios(
            docs,
            lambda rows, log_ratios: rows.filter(log_ratios < threshold),
            docs.schema,
        )

    def _with_log_ratios(
        self,
        docs: DataFrame,
        postprocess: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        def score_batch(
            rows: pa.RecordBatch, expressions: KeyedTable, pairs: KeyedTable
        ) -> pa.RecordBatch:
            return postprocess(
                rows,
                _mean_log_ratios(_normalize_words(rows["text"]), expressions, pairs),
            )

        return map_with_tables(
            docs, [self.expressions, self.pairs], _get_lookup_keys, score_batch, schema
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000
) -> ToxicityModel:
    """Fit both models on the full text of labelled documents. ``labels`` has columns ``doc_id`` and ``toxic``.

    Training uses a deterministic random sample of at most ``max_per_class`` labels per class. This limit allows the
    labels to be broadcast, so only the sampled texts are shuffled. The model stores every word and bigram of the
    sample in scratch tables, regardless of text length.

    Labels with a null id or a value other than 0 or 1 are ignored, and an id with conflicting labels is treated as
    toxic. Texts are deduplicated within each class. If either class has no examples, every score equals the prior,
    which is below 0.5 when there are no labels at all.
    """
    valid_labels = (
        labels.select(document_id(), col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .dropna()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    class_filters = [col("label") == label for label in range(len(CLASSES))]
    n_ordinary, n_toxic = doc_labels.agg(*map(count_if, class_filters)).first()
    samples = [
        doc_labels.filter(in_class).orderBy(xxhash64("doc_id")).limit(max_per_class)
        for in_class in class_filters
    ]
    labelled = docs.select(document_id(), text_or_empty()).join(
        broadcast(samples[0].union(samples[1])), "doc_id"
    )
    examples = materialize(
        labelled.select("label", "text").distinct(), compression="zstd"
    )
    pairs = materialize(_count_bigrams(examples), compression="zstd")
    bigram_key = shiftleft("context", 1).bitwiseXOR(col("key"))
    keyed_pairs = pairs.select(bigram_key.alias("key"), *CLASSES)
    return ToxicityModel(
        _build_smoothed_expressions(examples, pairs),
        keyed_pairs,
        math.log((n_toxic + 1) / (n_ordinary + 2)),
    )


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, strip non-alphanumeric characters and deduplicate the vocabulary."""
    words = Words.of(texts.cast(pa.string()).fill_null(""))
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    words = words.respelled(pc.replace_with_mask(lowercased, has_non_alnum, stripped))
    encoded = words.vocabulary.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_HASH_SEED)), np.uint64
    ).view(np.int64)


def _stem_keys(words: pa.Array) -> np.ndarray:
    """Return one row per word: the key of the bare stem marker, then the keys of the word's stems, shortest first."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in (0, *STEM_LENGTHS))
    return np.column_stack(
        [
            _hash_strings(pc.binary_join_element_wise(stem, _STEM_MARKER, ""))
            for stem in stems
        ]
    )


def _distinct_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and second word codes of each distinct bigram, and the index of the bigram ending at each word.

    The code ``len(words.vocabulary)`` represents the start of a text.
    """
    n_codes = len(words.vocabulary) + 1
    prev_codes = np.roll(words.codes, 1).astype(np.int64)
    prev_codes[words.offsets[:-1][words.counts > 0]] = n_codes - 1
    pairs = pa.array(prev_codes * n_codes + words.codes).dictionary_encode()
    return *np.divmod(pairs.dictionary.to_numpy(), n_codes), pairs.indices.to_numpy()


def _word_keys(words: Words) -> np.ndarray:
    return _hash_strings(pa.concat_arrays([words.vocabulary, pa.array([_START_TOKEN])]))


def _get_lookup_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = _normalize_words(rows["text"])
    keys, (prev_codes, next_codes, _) = _word_keys(words), _distinct_bigrams(words)
    return (
        np.append(keys, _stem_keys(words.vocabulary)),
        keys[prev_codes] << 1 ^ keys[next_codes],
    )


def _mean_log_ratios(
    words: Words, expressions: KeyedTable, pairs: KeyedTable
) -> np.ndarray:
    keys, (prev_codes, next_codes, bigram_codes) = _word_keys(words), _distinct_bigrams(
        words
    )
    expr_idx = expressions.places(keys)
    oov_codes = np.flatnonzero(expr_idx[:-1] < 0)
    # An OOV word falls back to its stem with the highest evidence. Only stems with positive evidence are stored.
    stem_idx = expressions.places(
        _stem_keys(words.vocabulary.take(oov_codes)).ravel()
    ).reshape(-1, len(STEM_LENGTHS) + 1)
    expr_idx[oov_codes] = stem_idx[
        np.arange(len(oov_codes)), expressions["evidence"][stem_idx].argmax(axis=1)
    ]

    prev_idx = expr_idx[prev_codes]
    next_idx = expr_idx[next_codes]
    pair_idx = pairs.places(keys[prev_codes] << 1 ^ keys[next_codes])
    class_probs = []
    for name in CLASSES:
        totals = expressions[f"{name}_total"][prev_idx]
        unigrams = expressions[f"{name}_unigram"][next_idx]
        backoff_mass = DISCOUNT * expressions[f"{name}_types"][prev_idx]
        smoothed_counts = (
            np.maximum(pairs[name][pair_idx] - DISCOUNT, 0) + backoff_mass * unigrams
        )
        class_probs.append(
            np.where(totals > 0, smoothed_counts / np.maximum(totals, 1), unigrams)
        )
    mean = (class_probs[0] + class_probs[1]) / 2
    delta = expressions["weight"][next_idx] * (class_probs[1] - class_probs[0]) / 2
    surpluses = expressions["surplus"][prev_idx]
    log_ratios = np.log(
        (mean + delta) * (1 - surpluses) / ((mean - delta) * (1 + surpluses))
    )
    text_idx = np.arange(len(words.counts))
    return np.bincount(
        np.repeat(text_idx, words.counts), log_ratios[bigram_codes], len(text_idx)
    ) / np.maximum(words.counts, 1)


def _count_per_class(
    codes: np.ndarray, labels: np.ndarray, n_codes: int
) -> list[np.ndarray]:
    return [
        np.bincount(codes[labels == label], minlength=n_codes)
        for label in range(len(CLASSES))
    ]


def _distinct_code_text_pairs(
    codes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (code, text index) pairs as two arrays."""
    return np.divmod(
        run_length_encode(
            np.sort(codes.astype(np.int64) * n_texts + text_idx, axis=None)
        )[0],
        n_texts,
    )


def _distinct_word_text_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    n_texts = len(words.counts)
    return _distinct_code_text_pairs(
        words.codes, np.repeat(np.arange(n_texts), words.counts), n_texts
    )


def _word_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``ordinary`` and ``toxic`` texts that contain each ``word``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = _normalize_words(batch["text"])
            codes, text_idx = _distinct_word_text_pairs(words)
            counts = _count_per_class(
                codes, batch["label"].to_numpy()[text_idx], len(words.vocabulary)
            )
            yield pa.record_batch([words.vocabulary, *counts], ["word", *CLASSES])

    partial_counts = examples.mapInArrow(
        count_words, "word string, ordinary long, toxic long"
    ).filter(col("word") != "")
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )


def _stem_document_frequencies(examples: DataFrame) -> DataFrame:
    """Return partial (per-batch) counts of the ``texts`` that contain a word with each ``stem``."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = _normalize_words(batch["text"])
            codes, text_idx = _distinct_word_text_pairs(words)
            keys = _stem_keys(words.vocabulary)[:, 1:]
            stems, stem_codes = np.unique(keys, return_inverse=True)
            text_stem_codes, _ = _distinct_code_text_pairs(
                stem_codes.reshape(keys.shape)[codes], text_idx[:, None], len(batch)
            )
            yield pa.record_batch(
                [stems, np.bincount(text_stem_codes, minlength=len(stems))],
                ["stem", "texts"],
            )

    return examples.select("text").mapInArrow(count_stems, "stem long, texts long")


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count bigrams in ``ordinary`` and ``toxic`` texts. ``context`` and ``key`` are the first and second word's hashes."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = _normalize_words(batch["text"])
            keys, (prev_codes, next_codes, bigram_codes) = _word_keys(
                words
            ), _distinct_bigrams(words)
            counts = _count_per_class(
                bigram_codes,
                np.repeat(batch["label"].to_numpy(), words.counts),
                len(prev_codes),
            )
            yield pa.record_batch(
                [keys[prev_codes], keys[next_codes], *counts],
                ["context", "key", *CLASSES],
            )

    partial_counts = examples.mapInArrow(
        count_pairs, "context long, key long, ordinary long, toxic long"
    )
    return partial_counts.groupBy("context", "key").agg(
        *(F.sum(name).cast("int").alias(name) for name in CLASSES)
    )


@keeps_only_result
def _build_lexicon(examples: DataFrame) -> DataFrame:
    """Return each expression's ``key``, ``evidence``, ``weight`` and per-class count of words that have it as their stem.

    A word absent from ordinary texts only needs a lift above 1; the required lift grows with its frequency in them.
    A word inherits its stem's evidence, reduced by any negative evidence of its own, when that is higher. A stem's
    toxic count excludes its most frequent word, otherwise "worthless" alone would make "word" and "work" toxic.
    A stem must also occur in at least two toxic texts, otherwise a single text with many forms of a harmless word
    would make them all toxic.
    """
    words, (ordinary, toxic), evidence = (
        materialize(_word_document_frequencies(examples)),
        map(col, CLASSES),
        col("evidence"),
    )
    total_ordinary, total_toxic = words.agg(*map(F.sum, CLASSES)).first()
    base_odds = lit(
        total_toxic / total_ordinary if total_toxic and total_ordinary else None
    ).cast("double")

    prefixes = words.withColumn("length", explode(lit(list(STEM_LENGTHS)))).filter(
        F.length("word") >= col("length")
    )
    prefixes = prefixes.withColumn(
        "stem", xxhash64(concat(left("word", "length"), lit(_STEM_MARKER)))
    )
    counts = prefixes.unionByName(
        _stem_document_frequencies(examples.filter(col("label") == 1)),
        allowMissingColumns=True,
    )
    toxic_support = when(F.sum("texts") > 1, F.sum(toxic) - F.max(toxic)).otherwise(0)
    stem_counts = counts.groupBy("stem").agg(
        toxic_support.alias("toxic"), F.sum(ordinary).alias("ordinary")
    )
    stems = materialize(
        stem_counts.select("stem", _signed_g_statistic(MIN_LIFT * base_odds)).filter(
            evidence > 0
        )
    )
    best_stem = F.max(struct(evidence, -col("length"), "stem")).alias("best")
    stemmed = words.join(
        lookup_join(prefixes, stems, "stem", "word").groupBy("word").agg(best_stem),
        "word",
        "left",
    )

    word_g = _signed_g_statistic(least(ordinary + 1, lit(MIN_LIFT)) * base_odds)
    word_row = (
        xxhash64("word"),
        greatest(word_g, col("best.evidence") + least(word_g, lit(0))),
        lit(0),
        lit(0),
    )
    oov_key = xxhash64(lit(_STEM_MARKER))
    null_evidence = lit(None).cast("double")
    stem_row = (
        coalesce("best.stem", oov_key),
        null_evidence,
        (ordinary > 0).cast("int"),
        (toxic > 0).cast("int"),
    )
    stacked = stemmed.select(
        stack(lit(2), *word_row, *stem_row).alias("key", "evidence", *CLASSES)
    )
    stem_entries = stems.toDF("key", "evidence").union(
        words.sparkSession.range(1).select(oov_key, null_evidence)
    )
    grouped = stacked.unionByName(stem_entries, allowMissingColumns=True).groupBy("key")
    # G is twice a log-likelihood ratio, so G / 2 is added to the log odds.
    weight = 1 / (1 + exp((HALF_WEIGHT_G - F.max(evidence)) / 2))
    form_counts = (F.sum(name).alias(name) for name in CLASSES)
    return grouped.agg(
        F.max(evidence).alias("evidence"), weight.alias("weight"), *form_counts
    ).fillna(0)


def _signed_g_statistic(odds: Column) -> Column:
    """Compute the G statistic of the ``toxic`` to ``ordinary`` ratio against ``odds``, negated if the ratio is lower."""
    ordinary, toxic = map(col, CLASSES)
    expected_ordinary = (toxic + ordinary) / (odds + 1)
    g = _deviance(toxic, expected_ordinary * odds) + _deviance(
        ordinary, expected_ordinary
    )
    return (signum(toxic - ordinary * odds) * g).alias("evidence")


def _deviance(observed: Column, expected: Column) -> Column:
    return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0.0)


@keeps_only_result
def _build_smoothed_expressions(examples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Subtract ``DISCOUNT`` from every count and redistribute that mass according to the lower-order distribution."""
    stats = materialize(_counts_per_expression(_build_lexicon(examples), pairs))
    # Add-one smoothing avoids zero probabilities. The start token is excluded because it only occurs as a context.
    pooled_count = sum(
        map(col, CLASSES), (col("key") != xxhash64(lit(_START_TOKEN))).cast("int")
    )
    size_aggs = (array(F.sum(name), count_if(col(name) > 0)) for name in CLASSES)
    pooled_total, *class_sizes = stats.agg(F.sum(pooled_count), *size_aggs).first()
    for name, (total, n_types) in zip(CLASSES, class_sizes, strict=True):
        unigram = _interpolated(
            _apply_discount(name), lit(total), lit(n_types), pooled_count / pooled_total
        )
        stats = stats.withColumn(f"{name}_unigram", unigram)

    mean_weights = stats.agg(
        *(
            _deterministic_sum(col(f"{name}_unigram") * col("weight"), 60)
            for name in CLASSES
        )
    )
    ordinary, toxic = (
        _interpolated(
            *(col(f"{name}_{suffix}") for suffix in ("weighted", "total", "types")),
            lit(mean_weight),
        )
        for name, mean_weight in zip(CLASSES, mean_weights.first(), strict=True)
    )
    class_columns = (
        f"{name}_{suffix}"
        for name in CLASSES
        for suffix in ("unigram", "total", "types")
    )
    return stats.select(
        "key",
        "evidence",
        "weight",
        *class_columns,
        ((toxic - ordinary) / 2).alias("surplus"),
    )


def _counts_per_expression(lexicon: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join the lexicon with each class's continuation counts and per-context bigram aggregates.

    The count for an unseen word form is the number of words in the class that share its stem.
    """
    type_counts = {name: count_if(col(name) > 0).cast("int") for name in CLASSES}
    continuation_counts = pairs.groupBy("key").agg(
        *(type_counts[name].alias(f"{name}_contexts") for name in CLASSES)
    )
    weighted_pairs = lookup_join(
        pairs, lexicon.select("key", "weight"), "key", "context"
    )
    context_stats = weighted_pairs.groupBy(col("context").alias("key")).agg(
        *(F.sum(name).cast("int").alias(f"{name}_total") for name in CLASSES),
        *(type_counts[name].alias(f"{name}_types") for name in CLASSES),
        *(
            _deterministic_sum(_apply_discount(name) * col("weight"), 32).alias(
                f"{name}_weighted"
            )
            for name in CLASSES
        ),
    )
    joined = (
        lexicon.join(continuation_counts, "key", "left")
        .join(context_stats, "key", "full")
        .fillna(0)
    )
    return joined.withColumns(
        {name: col(name) + col(f"{name}_contexts") for name in CLASSES}
    )


def _apply_discount(count_column: str) -> Column:
    return greatest(col(count_column) - DISCOUNT, lit(0))


def _interpolated(
    discounted: Column, total: Column, n_types: Column, lower_order: Column
) -> Column:
    return coalesce(
        try_divide(discounted + DISCOUNT * n_types * lower_order, total), lower_order
    )


def _deterministic_sum(value: Column, fraction_bits: int) -> Column:
    """Sum in fixed point so that the result does not depend on row order."""
    return F.sum(rint(value * 2.0**fraction_bits).cast("long")) / 2.0**fraction_bits
