"""Jobs that run each operator with its production settings on the tables in a data directory.

The input tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``), ``pages``
(``page_id``, ``url``, ``html``) and ``benchmark`` (``item_id``, ``text``).
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, when

from meterflow.errors import MissingInputError
from meterflow.llm.alignment import TokenAligner
from meterflow.llm.exact_dedup import deduplicate
from meterflow.llm.fingerprints import weighted_fingerprints
from meterflow.llm.line_dedup import apply_keep_bitmaps, keep_bitmaps
from meterflow.llm.main_text import extract_main_text
from meterflow.llm.mixing import assign_cyclic_weights, mix_sources
from meterflow.llm.near_dedup import near_duplicates
from meterflow.llm.packing import pack_pieces
from meterflow.llm.repeats import remove_repeats
from meterflow.llm.search import LexicalIndex
from meterflow.llm.surrogates import replace_entities
from meterflow.llm.tokenizing import tokenize_into_pieces
from meterflow.llm.toxicity import ToxicityModel, fit_toxicity
from meterflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    build_site_rules,
)
from meterflow.sources.tables import require_tables, table_location

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MATCHES_PER_ITEM = 50
SITES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Host names that suggest gambling, adult content, drug sales, spam, advertising or malware.
BLOCKED_HOST_GLOBS = """
    *casino* *poker* *betting* *.bets.* *.bets-* *-bets.* *-bets-*
    *porn* *xxx* *.adult.* *.adult-* *-adult.*
    *viagra* *.pills.* *.pills-* *-pills.* *-pills-*
    *.spam.* *.spam-* *-spam.*
    *.ads.* *.ads-* *-ads.* *adserver*
    *malware* *phishing*
""".split()
SURROGATE_SECRET_SETTING = "spark.meterflow.surrogate.secret"

logger = logging.getLogger(__name__)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching site rule, falling back to the host name blocklist."""
    rules = [
        *build_site_rules(SITES),
        *(Rule(BLOCK, host_glob) for host_glob in BLOCKED_HOST_GLOBS),
    ]
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules).drop(
        "glob"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag the 20% excluded from training as ``held_out``."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates keyed by ``spark.meterflow.surrogate.secret``."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, "")
    if not secret:
        logger.warning(
            "%s is not set, so anyone can test a guess against a surrogate.",
            SURROGATE_SECRET_SETTING,
        )
    return replace_entities(read_corpus_table(spark, data_dir, "documents"), secret)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return deduplicate(read_corpus_table(spark, data_dir, "documents")).verdicts


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 5-word shingles have at least 75% Jaccard similarity."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return each document's word counts and cleaned text digest."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in 3+ documents and return each document's line counts and cleaned text digest.

    A duplicated line is kept in the document with the largest id. Lines under 20 characters are always kept.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = apply_keep_bitmaps(docs, keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, as the likeliest sources of contamination."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    index = LexicalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return index.with_pair_lists(items).search(items, MATCHES_PER_ITEM)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and return alignment and link frequency stats and a groups digest."""
    aligner = TokenAligner(
        *(
            _tokenizer_path(filename, tokenizer_dir)
            for filename in ALIGNED_TOKENIZER_FILES
        )
    )
    alignments = aligner.align(read_corpus_table(spark, data_dir, "documents"))
    alignment_stats = aligner.describe(alignments, aligner.link_counts(alignments))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return alignment_stats.withColumn("groups_sha256", digest).drop("groups")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted MinHash fingerprint of each document for estimating pairwise similarity."""
    return weighted_fingerprints(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the same size as the corpus."""
    return build_production_mix(read_corpus_table(spark, data_dir, "documents"))


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of token ids."""
    pieces = build_production_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_texts,
        toxicity_scores,
        pseudonymised_texts,
        exact_duplicate_groups,
        near_duplicate_groups,
        repeated_passages,
        shared_lines,
        benchmark_matches,
        token_alignments,
        document_fingerprints,
        source_mix,
        sequence_layout,
    )
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    require_tables(spark, data_dir, table_name)
    return spark.read.parquet(str(table_location(spark, data_dir, table_name)))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with source weights cycling through 1, 2, 3 and at most three epochs."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def build_production_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS, wordwise=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return str(Path(directory, filename))


def _is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. Null ids have no label, so they are held out too."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
