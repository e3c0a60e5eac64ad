"""Shared conventions and helpers for document tables.

* ``doc_id`` is an integer and ``text`` a string. Null text is treated as empty.
* Words are separated by ASCII whitespace.
* An operator reads only the columns it specifies, so other columns may have any name.
* Operators whose output is keyed by id (exact and near deduplication, mixing) drop rows with a null id and
  treat rows that share an id as a single document. If those rows have different texts, all of these
  operators pick the same one.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Document rows are wide or expensive to process, so hot keys are salted into small buckets.
ROWS_PER_SALT = 250


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_versioned_documents(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``columns`` from rows with a non-null id.

    ``version`` is a hash of the text that distinguishes different texts with the same id.
    """
    version = xxhash64(text_or_empty()).alias("version")
    return docs.filter(col("doc_id").isNotNull()).select(
        document_id(), version, *columns
    )


def deduplicate_by_id(df: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Keep one row per id from the output of ``select_versioned_documents``.

    Call this after reducing texts to a compact form, to keep the shuffle small.
    """
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("version", *tiebreak_cols)
    )
    return (
        df.withColumn("version", row_number).filter(col("version") == 1).drop("version")
    )


def apply_verdicts(docs: DataFrame, verdicts: DataFrame, copies_col: str) -> DataFrame:
    """Filter or replicate documents according to an operator's ``verdicts``, preserving all columns.

    ``copies_col`` names a copy count or a boolean keep flag. ``verdicts`` must have one row per ``doc_id``.
    """
    copy_counts = verdicts.select(
        "doc_id", col(copies_col).cast("int").alias("copies")
    ).filter(col("copies") > 0)
    joined = select_versioned_documents(docs, struct("*").alias("row")).join(
        copy_counts.hint("shuffle_hash"), "doc_id"
    )
    return (
        deduplicate_by_id(joined)
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
