"""Near-duplicate clustering with SuperMinHash, LSH banding, exact verification and union-find.

No step enumerates all pairs in a bucket, and no bucket is capped:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose signatures match in a band share a bucket. Each is verified against the bucket's
   *pivot*, its smallest set. That costs one comparison per member and merges most clusters.
3. A bucket whose non-pivot members still span several components may contain more edges. All such members go
   through an exact search by prefix filtering (Xiao, Wang, Lin and Yu 2008), which pairs only documents from
   different components that could still reach the threshold. This prunes documents that only share boilerplate,
   and those with too little overlap with the union of a large component's shingle sets.

Every grouping is a partial aggregate and every join on a potentially skewed key is salted.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    min_by,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from meterflow.llm.components import connected_components, with_component_id
from meterflow.llm.documents import (
    ROWS_PER_SALT,
    select_versioned_documents,
    deduplicate_by_id,
    text_or_empty,
)
from meterflow.llm.shingles import ShingleSets, band_buckets
from meterflow.llm.words import bounded_slices
from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import keeps_only_result, materialize

# Up to this many component members, comparing a document with each is cheaper than building their shingle union.
_SMALL_PARTNER_COUNT = 16
_DOC_COMPONENT_KEYS = ["doc_id", "partner_component"]


@keeps_only_result
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 32,
    band_slots: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` for each document.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``min_percent``, and
    clusters are the connected components. Edges are verified on the full sets. LSH banding misses a pair of
    similarity s with a probability of about (1 - s ** band_slots) ** bands: by default 5 in a million at
    the threshold, and 5 in 100 million at 0.8.

    A text that is null or has no words has no shingles and forms a singleton cluster. Long texts are not truncated.
    Rows without an id are dropped, rows that share an id count as one document, other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = select_versioned_documents(docs, text_or_empty())
    signatures = materialize(
        _compute_signatures(texts, shingle_words, bands, band_slots)
    )
    documents = deduplicate_by_id(signatures.drop("buckets"))
    non_empty = documents.filter(col("size") > 0)
    representatives = materialize(
        non_empty.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("count")
        )
    )
    members = _find_shared_buckets(
        signatures.join(representatives, ["doc_id", "set_digest"], "left_semi")
    )
    candidates = texts.join(
        members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"
    )
    sets = materialize(
        _compute_shingle_sets(deduplicate_by_id(candidates), shingle_words)
    )

    components = connected_components(
        _verify_pairs(_generate_pivot_pairs(members, min_percent), sets, min_percent)
    )
    unresolved = materialize(
        sets.join(
            _find_unresolved_documents(members, components).hint("shuffle_hash"),
            "doc_id",
        )
    )
    if not unresolved.isEmpty():
        components = _with_remaining_links(components, unresolved, min_percent)

    clusters = with_component_id(representatives, components).select(
        "set_digest", "component_id"
    )
    with_join_key = documents.withColumn(
        "set_digest", when(col("size") > 0, col("set_digest"))
    )
    clustered = salted_join(
        with_join_key,
        clusters,
        ["set_digest"],
        "doc_id",
        "left",
        representatives,
        ROWS_PER_SALT,
    )
    root_id = coalesce("component_id", "doc_id")
    is_root = col("doc_id") == root_id
    return clustered.select(
        "doc_id",
        col("size").alias("n_shingles"),
        root_id.alias("component_id"),
        is_root.alias("kept"),
    )


def _with_remaining_links(
    components: DataFrame, unresolved: DataFrame, min_percent: int
) -> DataFrame:
    prefixes = _compute_prefixes(unresolved, min_percent)
    sets = unresolved.drop("component_id")
    merged = components
    if prefixes.isEmpty():
        return components
    hot = materialize(
        prefixes.groupBy("shingle").count().filter(col("count") > ROWS_PER_SALT)
    )
    for find_pairs in (
        _find_best_candidate_pairs,
        partial(_find_remaining_candidate_pairs, sets=sets, min_percent=min_percent),
    ):
        pairs = find_pairs(
            (
                prefixes
                if merged is components
                else materialize(with_component_id(prefixes, merged))
            ),
            hot,
        )
        if (
            not pairs.isEmpty()
            and not (edges := _verify_pairs(pairs, sets, min_percent)).isEmpty()
        ):
            merged = connected_components(merged.union(edges))
    return merged


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: int, band_slots: int
) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            sets = ShingleSets.of(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "size": sets.sizes,
                    "set_digest": sets.digests(),
                    "buckets": band_buckets(
                        sets.super_min_hash(bands * band_slots), bands
                    ),
                }
            )

    return texts.mapInArrow(
        minhash_batches,
        "doc_id long, version long, size long, set_digest binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            shingles = ShingleSets.of(batch["text"], shingle_words).to_arrow()
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


@keeps_only_result
def _find_shared_buckets(signed: DataFrame) -> DataFrame:
    """Return the members of all multi-member buckets, each with the bucket's ``pivot`` and ``pivot_size``."""
    members = signed.select("doc_id", "size", explode("buckets").alias("bucket"))
    # Among variants of the same text, the smallest is the most similar to all others. The tie-breaker is the same
    # in all buckets, so that each document is compared with few distinct pivots.
    pivot_sort_key = shiftleft("size", 32) + F.hash("doc_id")
    buckets = members.groupBy("bucket").agg(
        min_by("doc_id", pivot_sort_key).alias("pivot"),
        F.min("size").alias("pivot_size"),
        count("*").alias("count"),
    )
    shared_buckets = materialize(buckets.filter(col("count") > 1))
    return _salted_lookup(
        members, shared_buckets.drop("count"), ["bucket"], shared_buckets
    )


def _generate_pivot_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    passes_size_filter = 100 * col("pivot_size") >= min_percent * col("size")
    non_pivots = members.filter((col("doc_id") != col("pivot")) & passes_size_filter)
    return non_pivots.select("doc_id", col("pivot").alias("partner")).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep the (``doc_id``, ``partner``) pairs whose full sets meet the Jaccard threshold. ``partner`` may be skewed."""
    with_doc_shingles = sets.join(pairs.hint("shuffle_hash"), "doc_id")
    partners = sets.toDF("partner", "partner_shingles").hint("merge")
    paired_sets = _salted_lookup(
        with_doc_shingles, partners, ["partner"], pairs.groupBy("partner").count()
    )
    overlap = size(array_intersect("shingles", "partner_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("partner_shingles")
    verified = paired_sets.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    )
    return materialize(verified.select("doc_id", "partner"))


def _find_unresolved_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` of non-pivots that share a bucket with a non-pivot of another component."""
    non_pivots = materialize(
        with_component_id(members.filter(col("doc_id") != col("pivot")), components)
    )
    return (
        _filter_cross_component_keys(non_pivots, "bucket")
        .select("doc_id", "component_id")
        .distinct()
    )


@keeps_only_result
def _compute_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match in another component.

    The overlap is then limited to that shingle and the more frequent ones. ``reach`` is the largest partner
    size for which this overlap meets the threshold.
    """
    shingles = sets.select(
        "doc_id",
        "component_id",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    by_frequency_desc = sort_array(collect_list(struct("count", "shingle")), asc=False)[
        "shingle"
    ]
    doc_cols = ["doc_id", "component_id", "size"]
    ordered = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy(doc_cols)
        .agg(by_frequency_desc.alias("shared"))
    )
    exploded = ordered.select(*doc_cols, posexplode("shared").alias("place", "shingle"))
    size_bound = _max_partner_size(col("place").cast("long") + 1, min_percent)
    with_size_bound = exploded.select(*doc_cols, "shingle", size_bound.alias("reach"))
    return with_size_bound.filter(100 * col("reach") >= min_percent * col("size"))


def _max_partner_size(max_overlap: Column, min_percent: int) -> Column:
    """Return the largest partner size at which ``max_overlap`` meets the threshold for a set of the row's ``size``."""
    return floor(max_overlap * (100 + min_percent) / min_percent) - col("size")


@keeps_only_result
def _find_best_candidate_pairs(prefixes: DataFrame, hot: DataFrame) -> DataFrame:
    """Pair each document with the best candidate for each of its prefix shingles. ``hot`` holds the hot key counts.

    Verifying these first merges leftover documents into a large component without comparing them with every member.
    """
    partners = _to_partner_prefixes(prefixes)
    slack = col("partner_reach") - col("partner_size")
    best = F.max(
        struct(slack, "partner", "partner_component", "partner_size", "partner_reach")
    ).alias("best")
    best_partners = partners.groupBy("shingle").agg(best).select("shingle", "best.*")
    return (
        _salted_lookup(prefixes, best_partners, ["shingle"], hot)
        .filter(_is_candidate_pair())
        .select("doc_id", "partner")
        .distinct()
    )


@keeps_only_result
def _find_remaining_candidate_pairs(
    prefixes: DataFrame, hot: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return all cross-component pairs that pass prefix filtering.

    Each document is first checked against a component's best-case bounds, and joined to its members only if it passes.
    """
    partners = _to_partner_prefixes(prefixes)
    group_keys = ["shingle", "partner_component"]
    component_bounds = partners.groupBy(group_keys).agg(
        F.min("partner_size").alias("partner_size"),
        F.max("partner_reach").alias("partner_reach"),
        count("*").alias("count"),
    )
    candidates = materialize(
        _salted_lookup(prefixes, component_bounds, ["shingle"], hot).filter(
            _is_candidate_pair()
        )
    )
    if candidates.isEmpty():
        return candidates.select(_DOC_COMPONENT_KEYS).toDF("doc_id", "partner")
    high_fanout = candidates.filter(col("count") > _SMALL_PARTNER_COUNT)
    if not high_fanout.isEmpty():
        with_overlap = candidates.join(
            _compute_component_overlaps(high_fanout, partners, sets),
            _DOC_COMPONENT_KEYS,
            "left",
        )
        size_bound = least("reach", _max_partner_size(col("overlap"), min_percent))
        candidates = with_overlap.withColumn("reach", size_bound).filter(
            _is_candidate_pair()
        )
    probes = candidates.select(*prefixes.columns, "partner_component")
    key_counts = high_fanout.select(*group_keys, "count").distinct()
    joined = salted_join(
        partners,
        probes,
        group_keys,
        "partner",
        sizes=key_counts,
        rows_per_salt=ROWS_PER_SALT,
    )
    partner_is_smaller = struct("partner_size", "partner") < struct("size", "doc_id")
    return (
        joined.filter(_is_candidate_pair() & partner_is_smaller)
        .select("doc_id", "partner")
        .distinct()
    )


def _compute_component_overlaps(
    candidates: DataFrame, partners: DataFrame, sets: DataFrame
) -> DataFrame:
    """Compute each candidate ``doc_id``'s ``overlap`` with the union of the partner sets in ``partner_component``."""
    candidates = materialize(candidates.select(_DOC_COMPONENT_KEYS).distinct())
    shingle = explode("shingles").alias("shingle")
    members = (
        partners.select("partner", "partner_component")
        .distinct()
        .toDF(*_DOC_COMPONENT_KEYS)
    )
    members = _salted_lookup(
        members,
        candidates.select("partner_component").distinct(),
        ["partner_component"],
    )
    component_shingles = (
        sets.join(members.hint("shuffle_hash"), "doc_id")
        .select("partner_component", shingle)
        .distinct()
    )
    doc_shingles = sets.join(candidates.hint("shuffle_hash"), "doc_id").select(
        *_DOC_COMPONENT_KEYS, shingle
    )
    return (
        _salted_lookup(
            doc_shingles, component_shingles, ["partner_component", "shingle"]
        )
        .groupBy(_DOC_COMPONENT_KEYS)
        .agg(count("*").alias("overlap"))
    )


def _to_partner_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return prefixes for the smaller set of a pair. They are shorter, as ``reach`` must be at least the set's size."""
    eligible = prefixes.filter(col("reach") >= col("size"))
    return eligible.select("shingle", "doc_id", "component_id", "size", "reach").toDF(
        "shingle", "partner", "partner_component", "partner_size", "partner_reach"
    )


def _is_candidate_pair() -> Column:
    within_size_bounds = (col("partner_size") <= col("reach")) & (
        col("size") <= col("partner_reach")
    )
    return within_size_bounds & (col("component_id") != col("partner_component"))


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one component, adding the key's row count as ``count``."""
    spans_components = (F.min("component_id") < F.max("component_id")).alias("mixed")
    key_counts = materialize(
        df.groupBy(key)
        .agg(count("*").alias("count"), spans_components)
        .filter("mixed")
        .drop("mixed")
    )
    return _salted_lookup(df, key_counts, [key], key_counts)


def _salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    return salted_join(
        df, lookup, join_keys, "doc_id", sizes=key_counts, rows_per_salt=ROWS_PER_SALT
    )
