"""Pipeline that turns raw documents into packed training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except
the last returns rows of ``docs`` with the same schema. Null and empty texts, long texts, ties, extra columns and
empty tables are handled as documented in ``meterflow.llm``; each stage notes the effect on its output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import jobs
from meterflow.llm.documents import apply_verdicts
from meterflow.llm.exact_dedup import deduplicate
from meterflow.llm.near_dedup import near_duplicates
from meterflow.llm.packing import pack_pieces
from meterflow.sources.scratch import keeps_only_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Classification uses only the row's text. Texts with no words are kept unless the majority label is toxic.
    """
    return jobs.train_toxicity_model(spark, sf_dir).without_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null and blank texts form one duplicate group. Rows with a null id are dropped, and each id is kept at most once.
    """
    return apply_verdicts(docs, deduplicate(docs).verdicts, "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by sharing 75% of their 5-word shingles.

    Texts with no words are all kept. Rows with a null id are dropped, and each id is kept at most once.
    """
    return apply_verdicts(docs, near_duplicates(docs), "kept")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears up to three times, with its original id.

    Null counts as a source. Rows with a null id are dropped, and rows that share an id count as one document.
    """
    return apply_verdicts(docs, jobs.build_production_mix(docs), "copies")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign its pieces and their token ``ids`` to training sequences.

    A null or empty text yields one token. ``meterflow.llm.packing.assemble_sequences`` concatenates the pieces.
    """
    packed_df = pack_pieces(jobs.build_production_pieces(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in preprocessing_stages:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return last_stage(spark, docs, sf_dir)
