import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from meterflow.llm import jobs
from meterflow.llm.exact_dedup import DigestIndex, deduplicate
from meterflow.llm.perfect_hash import PerfectHash
from tests.llm.corpus import index_by_id, documents
from tests.support import collect_column


def random_keys(count):
    return np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)


def verdicts(result):
    return {doc_id: row[1:4] for doc_id, row in index_by_id(result.verdicts).items()}


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    perfect_hash = PerfectHash.build(random_keys(count))
    assert sorted(perfect_hash.slots(random_keys(count))) == list(range(count))
    assert perfect_hash.marks.words.nbytes * 8 < 3.5 * count + 256


def test_hash_uses_every_key_word_and_rejects_duplicate_keys():
    keys = np.eye(4, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(keys[[0, 1, 0]])


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (3, "a\x0bb"),
        (4, "AB"),
        (5, "a b"),
        (6, None),
        (7, ""),
        (8, "\r\n"),
    ]
    result = deduplicate(documents(spark, rows))
    assert verdicts(result) == {
        **{
            1: (2, 3, False),
            2: (2, 3, True),
            3: (2, 3, False),
            4: (4, 1, True),
            5: (5, 1, True),
        },
        **{6: (8, 3, False), 7: (8, 3, False), 8: (8, 3, True)},
    }
    assert (
        index_by_id(result.verdicts)[3].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    )


def test_job_matches_reference_with_index_hits_and_misses(
    spark, sample_corpus, monkeypatch
):
    original_lookup, results = DigestIndex.lookup, []
    monkeypatch.setattr(
        DigestIndex,
        "lookup",
        lambda *args: results.append(original_lookup(*args)) or results[-1],
    )
    actual = index_by_id(jobs.exact_duplicate_groups(spark, sample_corpus))
    groups_by_digest = defaultdict(list)
    for doc_id, text in spark.read.parquet(f"{sample_corpus}/documents.parquet")[
        "doc_id", "text"
    ].collect():
        groups_by_digest[
            hashlib.sha256(b"".join(text.encode().split())).hexdigest()
        ].append((-len(text), doc_id))
    assert actual == {
        doc_id: (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups_by_digest.items()
        for _, doc_id in group
    }
    lookups = index_by_id(results[0]).values()
    assert (
        len(lookups) == len(actual)
        and 0.4 < sum(row.keep_id is None for row in lookups) / len(lookups) < 0.52
    )
    assert any(
        row.keep_id is not None and row.group_size < actual[row.doc_id].group_size
        for row in lookups
    )


def test_newer_duplicate_replaces_older_only_if_strictly_longer(spark):
    rows = enumerate(["a b", "c d", "ab", "x", "a  b", "c\td", "y", " y"])
    assert [
        verdict[:2]
        for _, verdict in sorted(verdicts(deduplicate(documents(spark, rows))).items())
    ] == [
        *[(4, 3), (1, 2), (4, 3), (3, 1)],
        *[(4, 3), (1, 2), (7, 2), (7, 2)],
    ]


def test_deduplicates_against_saved_index_and_within_new_batch(spark, tmp_path):
    first_result = deduplicate(documents(spark, [(i, f"old {i}") for i in range(500)]))
    first_result.index.save(str(tmp_path / "index"))
    saved_index = DigestIndex.load(spark, str(tmp_path / "index"))

    new_rows = [(1000 + i, f"new {i}") for i in range(500)]
    second_result = deduplicate(
        documents(spark, [*new_rows, (2000, "old    7"), (2001, "new  7")]), saved_index
    )
    expected = {doc_id: (doc_id, 1, True) for doc_id, _ in new_rows}
    assert verdicts(second_result) == expected | {
        2000: (7, 2, False),
        1007: (2001, 2, False),
        2001: (2001, 2, True),
    }

    third_batch_df = documents(
        spark, [(3000, "old 7"), (3001, "old 8"), (3002, "new 8")]
    )
    assert verdicts(
        deduplicate(third_batch_df, saved_index.updated_with(second_result.index))
    ) == {
        3000: (7, 3, False),
        3001: (8, 2, False),
        3002: (1008, 2, False),
    }


def test_hot_key_lookups_are_spread_across_partitions(spark, many_partitions):
    result = deduplicate(documents(spark, [(i, str(i * (i % 2))) for i in range(6000)]))
    assert index_by_id(result.verdicts)[5998][1:4] == (0, 3000, False)
    assert (
        max(
            collect_column(
                result.verdicts.groupBy(spark_partition_id()).count(), "count"
            )
        )
        < 2000
    )


def test_handles_edge_case_rows(spark):
    prefix = "x" * 3_000_000
    rows = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + " a"),
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
    ]
    expected = {1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True), 4: (4, 1, True)}
    empty_result = deduplicate(documents(spark, []))
    assert verdicts(empty_result) == {}
    assert verdicts(deduplicate(documents(spark, rows), empty_result.index)) == expected
