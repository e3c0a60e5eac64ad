"""Join and sampling utilities for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

ROWS_PER_SALT = 100_000
# Caps the size of the broadcast list of salted keys. Keys beyond the cap are joined unsalted;
# each holds less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000
# Maximum number of copies of a row that a task generates in one step.
COPIES_PER_STEP = 2048


def find_hot_keys(sizes: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Return the largest keys in ``sizes`` with ``count`` above ``threshold``, capped so they can be broadcast."""
    return (
        sizes.filter(col("count") > threshold)
        .orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table with few rows per key, salting the hot keys.

    ``sizes`` holds the join keys and their row counts in ``count``. Pass it if already computed
    to avoid an extra scan of ``rows``.
    """
    keys = list(keys)
    sizes = rows.groupBy(keys).count() if sizes is None else sizes
    hot_keys = find_hot_keys(sizes, keys, rows_per_salt)
    # A few salts per partition are enough to distribute a key evenly.
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = least(ceil(col("count") / rows_per_salt), lit(max_salts))
    salted_keys = broadcast(hot_keys.select(*keys, required_salts.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = greatest(lit(False), *(col(key).isNull() for key in keys))
    salt = when(has_null_key, xxhash64(row_id)).otherwise(
        pmod(xxhash64(row_id), num_salts)
    )
    left = rows.join(salted_keys, keys, "left").withColumn("_salt", salt)
    right = lookup.join(salted_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def replicate_rows(
    rows: DataFrame, key: str, num_copies: Column, name: str
) -> DataFrame:
    """Replicate each row ``num_copies`` times, with a zero-based copy index in column ``name``.

    Rows are exploded in two steps with a shuffle in between, so a key with many copies is spread
    across tasks.
    """
    chunk_start = col("_first")
    return (
        rows.withColumn(
            "_first",
            explode(
                sequence(lit(0), num_copies.cast("long") - 1, lit(COPIES_PER_STEP))
            ),
        )
        .repartition(key, "_first")
        .withColumn(
            name,
            explode(
                sequence(
                    chunk_start, least(chunk_start + COPIES_PER_STEP, num_copies) - 1
                )
            ),
        )
        .drop("_first")
    )


def deterministic_uniform(seed: int, *id_columns: str) -> Column:
    """Return a hash-based uniform value in [0, 1] that is stable for each row across runs and retries."""
    return xxhash64(*id_columns, lit(seed)) / 2.0**64 + 0.5


def bottom_k_prefilter(draw: Column, k: int, total_rows: Column) -> Column:
    """Return a predicate that keeps the ``k`` lowest of ``total_rows`` uniform draws plus a margin, without sorting.

    The margin is ten standard deviations of the number of rows that pass.
    """
    return draw * total_rows <= k + 10 * k**0.5 + 100
