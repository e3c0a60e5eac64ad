"""Helpers for building small document DataFrames. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """anchor bucket component_id copies count digest fingerprint ids kept key label length n_chars offset
    position row score shard size start target terms version weight""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a 3-partition DataFrame from (doc_id, text[, source]) tuples, adding columns with clashing names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return with_clashing_columns(
        spark,
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (page_id, url[, html]) tuples, with partitions and extra columns as in ``documents``."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark, table).withColumns(
        dict.fromkeys(["text", "host", "rule"], lit(0))
    )


def with_clashing_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_NAMES, lit("clash")))
    )


def make_unique_words(seed: int | str, count: int) -> list[str]:
    """Return ``count`` distinct words unique to ``seed``."""
    return [f"w{seed}x{i}" for i in range(count)]


def random_words(rng: random.Random, count: int, vocab_size: int) -> list[str]:
    return [f"v{rng.randrange(vocab_size)}" for _ in range(count)]


def index_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
