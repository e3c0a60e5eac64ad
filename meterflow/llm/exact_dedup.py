"""Exact deduplication using a minimal perfect hash index of previously seen digests.

Texts are duplicates if they are identical after removing ASCII whitespace. Only SHA-256 digests are shuffled.
Every document is looked up in a historical index. Matches resolve to the indexed group, and unmatched documents
are grouped by digest. For incremental processing, pass the index from one batch to the next::

    first = deduplicate(january)
    second = deduplicate(february, history=first.index)
    first.index.updated_with(second.index).save(path)
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    percentile_approx,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from meterflow.llm.arrays import RankBitVector, from_binary
from meterflow.llm.documents import (
    ROWS_PER_SALT,
    WHITE_SPACE,
    select_versioned_documents,
    deduplicate_by_id,
    shuffle_partitions,
    text_or_empty,
)
from meterflow.llm.perfect_hash import PerfectHash
from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import materialize

DIGESTS_PER_SHARD = 100_000
# Caps the size of the broadcast per-shard row counts. Beyond 100 billion digests, shards get larger instead.
MAX_SHARDS = 1_000_000
LOOKUPS_PER_GROUP = 200_000

_DIGEST_DTYPE = np.dtype(("<u8", 4))
# Stored with each digest: the canonical document's id, its length in code points, and the group size.
_GROUP_COLUMNS = ["keep_id", "keep_chars", "group_size"]
_SHARD_SCHEMA = """
    shard int, level_sizes array<long>, marks binary,
    slots array<struct<digest binary, keep_id long, keep_chars long, group_size long>>
"""


@dataclass(frozen=True)
class DeduplicationResult:
    """``grouped`` holds each document's id and digest, plus its group's ``keep_id``, ``keep_chars`` and size."""

    grouped: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` (the canonical document), ``group_size``, ``kept`` and ``text_sha256``."""
        is_kept = col("doc_id") == col("keep_id")
        digest = lower(F.hex("digest"))
        return self.grouped.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            digest.alias("text_sha256"),
        )

    @cached_property
    def index(self) -> DigestIndex:
        """Return the digest index of these documents for use in later batches. Built on first access."""
        return DigestIndex.build(
            self.grouped.select("digest", *_GROUP_COLUMNS).distinct()
        )


def deduplicate(
    docs: DataFrame, history: DigestIndex | None = None
) -> DeduplicationResult:
    """Group exact duplicates, keeping the document with the most code points and breaking ties by smallest id.

    If ``history`` is omitted, it is built from the older half of ``docs`` (the smaller ids), and a longer duplicate
    in the newer half replaces the canonical document. If ``history`` is given, its canonical documents have already
    been emitted, so they are never replaced, and previously seen duplicates count towards the group sizes.

    Null, empty and blank texts are treated as equal, and long texts are not truncated. Rows with a null id are dropped,
    rows that share an id count as one document, other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    digest = unhex(sha2(regexp_replace(text, WHITE_SPACE, ""), 256))
    n_chars = length(text).cast("long")
    digests_df = materialize(
        deduplicate_by_id(
            select_versioned_documents(
                docs, digest.alias("digest"), n_chars.alias("n_chars")
            )
        )
    )
    is_new = lit(True)
    preserve_canonical = history is not None
    if history is None:
        median_id, n_rows = digests_df.agg(
            percentile_approx("doc_id", 0.5, 100), count("*")
        ).first()
        is_new = col("doc_id") > lit(median_id)
        history = DigestIndex.of(
            _aggregate_by_digest(digests_df.filter(~is_new)), n_rows // 2
        )
    lookup_results = materialize(history.lookup(digests_df, "doc_id"))
    is_matched = col("keep_id").isNotNull()
    updated_groups = _merge_new_members(
        lookup_results.filter(is_matched & is_new), preserve_canonical
    )
    return DeduplicationResult(
        _apply_group_updates(
            lookup_results,
            materialize(
                updated_groups.union(
                    _aggregate_by_digest(lookup_results.filter(~is_matched))
                )
            ),
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index from digest to canonical document, stored as one perfect hash and its slots per shard."""

    table: DataFrame
    shards: int

    @classmethod
    def of(cls, groups: DataFrame, expected_rows: int) -> DigestIndex:
        """Index rows of ``digest``, ``keep_id``, ``keep_chars`` and ``group_size``. Digests must be unique."""
        n_shards = min(
            max(
                math.ceil(expected_rows / DIGESTS_PER_SHARD),
                4 * shuffle_partitions(groups),
            ),
            MAX_SHARDS,
        )
        sharded = _with_shard(groups.select("digest", *_GROUP_COLUMNS), n_shards)
        return cls(
            sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA), n_shards
        )

    @classmethod
    def build(cls, groups: DataFrame) -> DigestIndex:
        """Build an index with ``of`` and materialize it for reuse."""
        groups = materialize(groups)
        index = cls.of(groups, groups.count())
        return cls(materialize(index.table), index.shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        table = spark.read.parquet(path)
        return cls(table.drop("shards"), table.agg(F.max("shards")).first()[0] or 1)

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        self.table.withColumn("shards", lit(self.shards)).write.parquet(path)

    def groups(self) -> DataFrame:
        return self.table.select(inline("slots"))

    def updated_with(self, updates: DigestIndex) -> DigestIndex:
        """Return a new index with the entries of ``updates`` upserted by digest."""
        return DigestIndex.build(
            self.groups()
            .join(updates.groups(), "digest", "left_anti")
            .union(updates.groups())
        )

    def lookup(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add ``keep_id``, ``keep_chars`` and ``group_size`` by ``digest``, with nulls for digests not in the index.

        Skewed shards, such as one with a heavily duplicated text, are salted by ``id_col``, and the index shard is
        replicated for each salt value (the ``lane`` column). Shards with no lookups are not shuffled.
        """
        sharded = _with_shard(df, self.shards)
        shard_counts = sharded.groupBy("shard").count().toArrow()
        rows_per_salt = min(
            2 * (pc.mean(shard_counts["count"]).as_py() or 1), LOOKUPS_PER_GROUP
        )
        shard_counts = df.sparkSession.createDataFrame(shard_counts)
        salt_counts = broadcast(
            shard_counts.select(
                "shard", ceil(col("count") / rows_per_salt).alias("lanes")
            )
        )
        queries = sharded.join(salt_counts, "shard").withColumn(
            "lane", pmod(xxhash64(id_col), "lanes")
        )
        replicas = self.table.join(salt_counts, "shard").withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        columns = df.columns

        def lookup_batch(batch: pa.Table, shard: pa.Table) -> pa.Table:
            group_arrays = _lookup_digests(
                shard, from_binary(batch["digest"], _DIGEST_DTYPE)[0]
            )
            return pa.table(
                [*batch.select(columns).columns, *group_arrays],
                [*columns, *_GROUP_COLUMNS],
            )

        schema = StructType(
            [*df.schema, *(StructField(name, LongType()) for name in _GROUP_COLUMNS)]
        )
        queries, replicas = (
            side.drop("lanes").groupBy("shard", "lane") for side in (queries, replicas)
        )
        return queries.cogroup(replicas).applyInArrow(lookup_batch, schema)


def _aggregate_by_digest(df: DataFrame) -> DataFrame:
    canonical_id = F.min(struct(-col("n_chars"), "doc_id"))["doc_id"]
    return (
        df.groupBy("digest")
        .agg(canonical_id, F.max("n_chars"), count("*"))
        .toDF("digest", *_GROUP_COLUMNS)
    )


def _merge_new_members(new_members: DataFrame, preserve_canonical: bool) -> DataFrame:
    """Merge new duplicates into their matched groups. Ties keep the existing canonical document, as it is older."""
    should_replace = lit(not preserve_canonical) & (col("n_chars") > col("keep_chars"))
    replacement = F.min(
        when(should_replace, struct(-col("n_chars"), "doc_id", "n_chars"))
    )
    groups = new_members.groupBy("digest", *_GROUP_COLUMNS).agg(
        replacement.alias("longer"), count("*").alias("copies")
    )
    canonical_cols = coalesce("longer.doc_id", "keep_id"), coalesce(
        "longer.n_chars", "keep_chars"
    )
    return groups.select(
        "digest", *canonical_cols, col("group_size") + col("copies")
    ).toDF("digest", *_GROUP_COLUMNS)


def _apply_group_updates(lookup_results: DataFrame, groups: DataFrame) -> DataFrame:
    """Overwrite the group columns of rows whose digest is in ``groups``. Large groups are salted to limit skew."""
    group_sizes = groups.select("digest", col("group_size").alias("count"))
    updates = groups.select("digest", struct(*_GROUP_COLUMNS).alias("newer"))
    joined = salted_join(
        lookup_results,
        updates,
        ["digest"],
        "doc_id",
        "left",
        group_sizes,
        ROWS_PER_SALT,
    )
    return joined.withColumns(
        {name: coalesce(f"newer.{name}", name) for name in _GROUP_COLUMNS}
    ).drop("newer")


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    return df.withColumn("shard", pmod(xxhash64("digest"), lit(n_shards)).cast("int"))


def _build_shard(groups: pa.Table) -> pa.Table:
    digests, _ = from_binary(groups["digest"], _DIGEST_DTYPE)
    perfect_hash = PerfectHash.build(digests)
    slots = (
        groups.drop_columns("shard")
        .take(np.argsort(perfect_hash.slots(digests)))
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "marks": [perfect_hash.marks.words.tobytes()],
            "slots": pa.ListArray.from_arrays([0, len(slots)], slots),
        }
    )


def _lookup_digests(shard: pa.Table, digests: np.ndarray) -> list[pa.Array]:
    """Return the group columns for each digest, or nulls unless its slot stores that exact digest."""
    if not shard.num_rows:
        return [pa.nulls(len(digests), pa.int64())] * len(_GROUP_COLUMNS)
    bit_vector = RankBitVector(np.frombuffer(shard["marks"][0].as_py(), "<u8"))
    slot_indices = PerfectHash(shard["level_sizes"][0].as_py(), bit_vector).slots(
        digests
    )
    slots = shard["slots"][0].values
    is_matched = (slot_indices >= 0) & (
        from_binary(slots.field("digest"), _DIGEST_DTYPE)[0][slot_indices] == digests
    ).all(axis=1)
    matched_indices = pa.array(slot_indices, mask=~is_matched)
    return [slots.field(name).take(matched_indices) for name in _GROUP_COLUMNS]
