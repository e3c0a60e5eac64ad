"""Cross-document line deduplication using only built-in Spark functions.

Lines are reduced to 128-bit hashes, which are range-partitioned with a secondary sort by document and position, so
a single scan of a partition sees each line's first document first. The result is one run-length encoded keep bitmap
per document, and no text is shuffled until the bitmaps are applied.

A line that occurs in much of the corpus causes skew. A document sample identifies these hot lines and, for each, a
cutoff document at which the duplicate threshold is already met. Later occurrences are dropped without being sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    flatten,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterflow.llm.documents import (
    ascii_lower,
    select_versioned_documents,
    text_or_empty,
)
from meterflow.sources.scratch import keeps_only_result, materialize

# Sample one in this many documents. This affects partition balance, but never the result.
SAMPLE_ONE_IN = 32
# Caps the broadcast table of hot lines. Lines that miss the cap have all their occurrences sorted,
# but each accounts for at most about 1 / MAX_HOT_LINES of all occurrences.
MAX_HOT_LINES = 100_000

_HASH_COLUMNS = ["hash_high", "hash_low"]
_TEXT_KEY_COLUMNS = ["doc_id", "version"]
_WHITESPACE_CHARS = " \t\n\v\f\r"


@keeps_only_result
def keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    largest_id_first: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_lines``, ``n_dropped`` and the ``keep_runs`` bitmap for each document.

    Text is split on line feeds, and lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A
    normalized line with at least ``min_length`` code points that occurs in at least ``min_documents`` documents is
    kept only in the first of them, including any repeats there. ``keep_runs`` lists the zero-based ``start`` and
    the ``length`` of each run of retained lines.

    Null or empty text counts as one empty line, and long texts are not truncated. Rows with a null id are dropped.
    Rows that share an id count as one document, with one bitmap per distinct text, identified by ``version``. Other
    columns are ignored, and empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    split_docs = select_versioned_documents(docs, _split_lines().alias("lines"))
    hashed = materialize(
        split_docs.select(
            *_TEXT_KEY_COLUMNS,
            size("lines").alias("n_lines"),
            _hash_lines(col("lines"), min_length).alias("hashes"),
        )
    )
    doc_order = bitwise_not("doc_id") if largest_id_first else col("doc_id")
    lines = hashed.select(*_TEXT_KEY_COLUMNS, doc_order.alias("turn"), inline("hashes"))
    with_cutoffs = lines.join(
        broadcast(materialize(_find_hot_lines(lines, min_documents))),
        _HASH_COLUMNS,
        "left",
    )
    is_after_cutoff = coalesce(col("turn") > col("enough_by"), lit(False))
    duplicates = _find_duplicate_occurrences(
        with_cutoffs.filter(~is_after_cutoff), min_documents
    )
    dropped = duplicates.union(
        with_cutoffs.filter(is_after_cutoff).select(duplicates.columns)
    )

    by_version = (
        hashed.drop("hashes")
        .unionByName(dropped, allowMissingColumns=True)
        .groupBy(_TEXT_KEY_COLUMNS)
    )
    aggregated = by_version.agg(
        F.max("n_lines").alias("n_lines"),
        sort_array(collect_set("position")).alias("dropped"),
    )
    return aggregated.select(
        *_TEXT_KEY_COLUMNS,
        col("n_lines").cast("long"),
        size("dropped").cast("long").alias("n_dropped"),
        _retained_line_runs(col("dropped"), col("n_lines")).alias("keep_runs"),
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the retained lines as ``text`` for each row with an id."""
    joined = select_versioned_documents(docs, text_or_empty()).join(
        bitmaps.hint("shuffle_hash"), _TEXT_KEY_COLUMNS
    )
    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    retained_lines = transform(
        array(_split_lines()), lambda lines: _lines_in_runs(lines, col("keep_runs"))
    )[0]
    text = when(col("n_dropped") == 0, col("text")).otherwise(
        array_join(retained_lines, "\n")
    )
    return joined.select("doc_id", "n_lines", "n_dropped", text.alias("text"))


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(lines: Column, min_length: int) -> Column:
    """Return the ``position`` and hash of each normalized line with at least ``min_length`` code points."""

    def hash_line(normalized_line: Column, position: Column) -> Column:
        hash_parts = (
            xxhash64(lit(name), normalized_line).alias(name) for name in _HASH_COLUMNS
        )
        return when(
            length(normalized_line) >= min_length,
            struct(position.alias("position"), *hash_parts),
        )

    stripped = transform(lines, lambda line: btrim(line, lit(_WHITESPACE_CHARS)))
    return array_compact(transform(transform(stripped, ascii_lower), hash_line))


def _find_hot_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the most frequent hashes, each with a cutoff (``enough_by``) at which ``min_documents`` is met.

    Sampled documents are hashed into ``min_documents`` buckets. Once a line has appeared in every bucket, it must
    occur in at least that many documents.
    """
    bucketed = lines.withColumn(
        "group", pmod(xxhash64("doc_id"), lit(min_documents * SAMPLE_ONE_IN))
    )
    sampled_buckets = bucketed.filter(col("group") < min_documents).groupBy(
        *_HASH_COLUMNS, "group"
    )
    bucket_stats = sampled_buckets.agg(
        F.min("turn").alias("turn"), count("*").alias("count")
    )
    line_stats = bucket_stats.groupBy(_HASH_COLUMNS).agg(
        F.max("turn").alias("enough_by"),
        count("*").alias("groups"),
        F.sum("count").alias("count"),
    )
    most_frequent = (
        line_stats.filter(col("groups") == min_documents)
        .orderBy(desc("count"))
        .limit(MAX_HOT_LINES)
    )
    return most_frequent.select(*_HASH_COLUMNS, "enough_by")


def _find_duplicate_occurrences(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return duplicate lines outside their first document. Both windows stream over the sorted range partitions."""
    ordered = lines.repartitionByRange(*_HASH_COLUMNS).sortWithinPartitions(
        *_HASH_COLUMNS, "turn", "position"
    )
    ranked = ordered.withColumn(
        "document", dense_rank().over(Window.partitionBy(_HASH_COLUMNS).orderBy("turn"))
    )
    counted = ranked.withColumn(
        "documents", F.max("document").over(Window.partitionBy(_HASH_COLUMNS))
    )
    return counted.filter(
        (col("document") > 1) & (col("documents") >= min_documents)
    ).select(*_TEXT_KEY_COLUMNS, "position")


def _retained_line_runs(dropped_positions: Column, n_lines: Column) -> Column:
    def build_run(prev_dropped: Column, next_dropped: Column) -> Column:
        return struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        )

    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def _lines_in_runs(lines: Column, runs: Column) -> Column:
    positions = flatten(
        transform(
            runs, lambda run: sequence(run["start"], run["start"] + run["length"] - 1)
        )
    )
    return transform(positions, lambda position: get(lines, position))
