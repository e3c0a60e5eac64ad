"""Weighted source mixing using only built-in Spark functions.

Each source first contributes as many full epochs as fit in its target. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis 2006): each document draws an exponential key, divided by its quality,
and documents are selected in key order until their cumulative size reaches the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from meterflow.llm.documents import (
    ROWS_PER_SALT,
    select_versioned_documents,
    deduplicate_by_id,
    text_or_empty,
    word_count,
)
from meterflow.operators.ordering import (
    CHUNK,
    ROW,
    add_series_positions,
    sort_into_chunks,
)
from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import materialize

_MIN_QUALITY = 1e-9


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix. Sizes are in words.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not sampled. The budget
    is ``budget_share`` times the total corpus size, allocated by weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed to the other sources. Documents are never split, so a
    source misses its target by at most half a document. ``quality`` is an expression over ``docs`` and defaults to
    ``prose_ratio``.

    Returns one row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (words
    across all copies), ``copies`` and ``source``. The result depends on ``seed`` but not on row order or partitioning.

    A null source is treated as its own source. Null text has size 0, and long texts are not truncated. Documents
    with null, NaN or non-positive quality sort last, and ties are broken by id. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    quality = prose_ratio(text_or_empty()) if quality is None else quality
    doc_stats = select_versioned_documents(
        docs,
        col("source").cast("string").alias("source"),
        _source_key(),
        word_count(text_or_empty()).alias("size"),
        greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)).alias(
            "quality"
        ),
    )
    unique_docs = materialize(deduplicate_by_id(doc_stats, "source", "quality"))
    sources = materialize(
        _with_targets(
            _join_source_weights(unique_docs, weights), budget_share, max_epochs
        )
    )
    # Map the upper 53 bits of the hash to a uniform value in (0, 1].
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) + 1) / 2.0**53
    with_sampling_keys = unique_docs.withColumn("key", -log(uniform) / col("quality"))
    with_offsets = _with_prefix_sums(
        with_sampling_keys, ["source_key"], ["key", "doc_id"], ["size"]
    )
    joined = salted_join(
        with_offsets,
        sources,
        ["source_key"],
        "doc_id",
        sizes=sources,
        rows_per_salt=ROWS_PER_SALT,
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("size_before") + col("size") / 2 < remainder).cast(
        "long"
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    indexed_sources = add_series_positions(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight_index = (col("position") % len(cycle)).cast("int")
    return indexed_sources.select(
        "source",
        get(lit([float(weight) for weight in cycle]), weight_index).alias("weight"),
    )


def prose_ratio(text: Column) -> Column:
    """Return the fraction of letters and whitespace, a language-agnostic quality proxy. Null for empty text."""
    return 1 - try_divide(
        length(regexp_replace(text, r"[\p{L}\p{M}\s]+", "")), length(text)
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _join_source_weights(doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
    sources = doc_stats.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.max(weight).alias("weight")
    )
    return materialize(
        sources.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` = min(cap, scale x weight), choosing the scale by water-filling so targets sum to the budget.

    Sources reach their caps in order of cap / weight. Each source gives a candidate scale by assuming that only the
    sources before it are capped. No candidate overestimates and one is exact, so the maximum is the correct scale.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    with_caps = sources.withColumn("cap", col("source_size") * max_epochs)
    active_sources = with_caps.filter(col("weight") > 0).withColumn(
        "cap_per_weight", col("cap") / col("weight")
    )
    prefix_sums = _with_prefix_sums(
        active_sources, [], ["cap_per_weight", "source_key"], ["cap", "weight"]
    )
    remaining_weight = greatest(lit(total_weight) - col("weight_before"), "weight")
    scale = prefix_sums.agg(
        F.max((lit(total_size) * budget_share - col("cap_before")) / remaining_weight)
    ).first()[0]
    return with_caps.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * (scale or 0.0))
    )


def _with_prefix_sums(
    df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """Add ``<name>_before``, each value column's exclusive prefix sum per key, without sending a whole key to one task."""
    chunked = sort_into_chunks(df, keys, order_cols)

    def sum_preceding(
        value_col: str, partition_cols: list[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    chunk_keys = [*keys, CHUNK]
    chunk_totals = chunked.groupBy(chunk_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    chunk_offsets = chunk_totals.select(
        *chunk_keys,
        *(
            sum_preceding(name, keys, CHUNK).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    return chunked.join(materialize(chunk_offsets), chunk_keys).withColumns(
        {
            f"{name}_before": col(f"{name}_before")
            + sum_preceding(name, chunk_keys, ROW)
            for name in value_cols
        }
    )
