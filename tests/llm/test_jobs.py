"""Check that jobs with a SQL equivalent return exactly the same results as their reference queries."""

import pyarrow.parquet as pq
import pytest

from meterflow import cli
from meterflow.llm import jobs, jobs_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.url_verdicts, jobs_sql.URL_VERDICTS, id="urls"),
        pytest.param(
            jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS, id="exact"
        ),
        pytest.param(
            jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS, id="near"
        ),
        pytest.param(jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES, id="passages"),
        pytest.param(jobs.shared_lines, jobs_sql.SHARED_LINES, id="lines"),
        pytest.param(jobs.benchmark_matches, jobs_sql.BENCHMARK_MATCHES, id="search"),
    ],
)
def test_job_matches_reference_sql(spark, sample_corpus, job, statement):
    assert_same_rows(job(spark, sample_corpus), run_sql(statement, sample_corpus))


def test_job_runs_from_cli(spark, sample_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert all(name in cli.build_parser(jobs.JOBS).format_help() for name in jobs.JOBS)
    assert (
        cli.main(
            ["document_fingerprints", sample_corpus, "--save", f"{tmp_path}/result"],
            jobs.JOBS,
        )
        == 0
    )
    assert len(pq.read_table(tmp_path / "result")) == len(
        pq.read_table(f"{sample_corpus}/documents.parquet")
    )
