"""Verify that losing executors during a job does not change its results."""

import corpus_pipeline
from meterflow.llm import jobs
from tests.support import assert_same_rows, losing_shuffle_files


def test_results_are_unchanged_after_shuffle_file_loss(
    spark, sample_data, many_partitions
):
    def run_jobs():
        shuffle_jobs = (
            corpus_pipeline.run,
            jobs.repeated_passages,
            jobs.document_fingerprints,
            jobs.pseudonymised_texts,
        )
        shuffle_jobs += (
            jobs.shared_lines,
            jobs.benchmark_matches,
            jobs.token_alignments,
        )
        return [
            job(spark, str(sample_data / "sf0.001")).toArrow() for job in shuffle_jobs
        ]

    baseline = run_jobs()
    with losing_shuffle_files(spark):
        recovered = run_jobs()
    for actual, expected in zip(recovered, baseline, strict=True):
        assert_same_rows(actual, expected)
