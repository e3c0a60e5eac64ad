"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe 2010), using only built-in Spark functions.

Each text is treated as a set of words weighted by term frequency. The probability that two fingerprints match in a
sample equals the generalised Jaccard similarity of the texts, sum(min(a, b)) / sum(max(a, b)).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    coalesce,
    col,
    explode,
    floor,
    format_string,
    get,
    inline_outer,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from meterflow.functions.parsing import with_pushdown_barrier
from meterflow.llm.documents import WORD, text_or_empty

SAMPLES = 64
_HEX_DIGITS = 8
# Sample keys for a text's most frequent terms are computed first. Their minimum is an upper bound that prunes most
# other terms without evaluating a logarithm. The bound is one of the text's own keys, so a candidate always remains.
_LEADING_TERMS = 4


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` of the full ``text``, with eight hex digits per sample.

    Identical texts get the same fingerprint, as do all texts that are null or have no words. Rows with the same
    keys, including null keys, are merged using each word's maximum weight across those rows, so duplicate rows
    do not affect the result. Other columns are ignored, and empty input returns no rows.

    Words are counted within each row and samples are aggregated map-side, so only fingerprints are shuffled.
    No shuffle is needed if ``docs`` is already partitioned by a subset of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = regexp_extract_all(text_or_empty(), lit(WORD), 0)
    terms = sort_array(transform(words, lambda word: xxhash64(word, lit(seed))))
    weighted_df = (
        docs.select(*keys, terms)
        .toDF(*key_aliases, "terms")
        .select(*key_aliases, "terms", _run_ends(col("terms")).alias("ends"))
        .select(
            *key_aliases,
            sort_array(_weighted_terms(col("terms"), col("ends")), asc=False).alias(
                "weighted"
            ),
        )
    )
    top_terms = (get("weighted", i) for i in range(_LEADING_TERMS))
    top_term_keys = (
        _sample_key_and_bound(top_term["term"], top_term["weight"])[0]
        for top_term in top_terms
    )
    sample_key, lower_bound = _sample_key_and_bound(col("term"), col("weight"))
    upper_bound = col("ceiling")
    candidates_df = (
        weighted_df.withColumn("sample", explode(sequence(lit(0), lit(samples - 1))))
        # Only a projection eliminates common subexpressions. Otherwise the method is too large for the JVM to compile.
        .withColumn("leading_key", least(*top_term_keys, lit(None)))
        .select(
            *key_aliases,
            "sample",
            "weighted",
            with_pushdown_barrier(ceiling=col("leading_key")),
        )
        .select(*key_aliases, "sample", "ceiling", inline_outer("weighted"))
        .filter(upper_bound.isNull() | (lower_bound <= upper_bound))
        .select(
            *key_aliases, "sample", "ceiling", with_pushdown_barrier(key=sample_key)
        )
        .filter(upper_bound.isNull() | (col("key") <= upper_bound))
    )
    # A sample key is determined by its term and level, so the minimum key also identifies the sample.
    min_hashes = [
        F.hash(F.min(when(col("sample") == sample, col("key"))))
        for sample in range(samples)
    ]
    fingerprint = format_string(f"%0{_HEX_DIGITS}x" * samples, *min_hashes)
    return (
        candidates_df.groupBy(key_aliases).agg(fingerprint).toDF(*keys, "fingerprint")
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, _HEX_DIGITS)
        == substring(right, pos, _HEX_DIGITS),
    )
    return array_size(matches) / array_size(starts)


def _run_ends(terms: Column) -> Column:
    """Return the exclusive end index of each run of equal terms in a sorted array."""
    positions = sequence(lit(0), size(terms))
    return F.filter(
        positions,
        lambda end: (end > 0) & ~get(terms, end - 1).eqNullSafe(get(terms, end)),
    )


def _weighted_terms(terms: Column, run_ends: Column) -> Column:
    def to_weighted_term(end: Column, run_index: Column) -> Column:
        start = coalesce(get(run_ends, run_index - 1), lit(0))
        return struct(
            (end - start).cast("double").alias("weight"),
            get(terms, start).alias("term"),
        )

    return transform(run_ends, to_weighted_term)


def _sample_key_and_bound(term: Column, weight: Column) -> tuple[Column, Column]:
    """Return a weighted term's key for the row's ``sample``, and a lower bound on that key.

    With r and c from Gamma(2, 1) and a uniform beta, all determined by the term and the sample, the term's level is
    t = floor(ln(weight) / r + beta) and its key is c / exp(r (t - beta + 1)). Given four uniform variates,
    r = -ln(u1 u2), beta = -ln(u1) / r and c = -ln(u3 u4) are independent and have the required distributions. The
    key simplifies to c u2 (u1 u2) ** t, where t is 0 if weight * u2 < 1. The lower bound needs no logarithm.
    """
    sample_seed = term.bitwiseXOR(col("sample"))
    u1 = _hash_to_uniform(xxhash64(bitwise_not(sample_seed)), 0, 32)
    u2, u3, u4 = (
        _hash_to_uniform(xxhash64(sample_seed), *bits)
        for bits in ((32, 32), (16, 16), (0, 16))
    )
    r, c = -log(u1 * u2), -log(u3 * u4)
    is_level_zero = weight * u2 < 1
    level = floor(log(weight / u1) / r)
    sample_key = c * u2 * when(is_level_zero, 1.0).otherwise(F.pow(u1 * u2, level))
    return sample_key, (1 - u3 * u4) * u2 * when(is_level_zero, 1.0).otherwise(
        u1 / weight
    )


def _hash_to_uniform(hash_value: Column, bit_offset: int, n_bits: int) -> Column:
    """Map ``n_bits`` bits of a hash to a uniform value in the open interval (0, 1)."""
    return (
        shiftright(hash_value, bit_offset).bitwiseAND(2**n_bits - 1) + 0.5
    ) * 2.0**-n_bits
