import pyarrow.parquet as pq
import pytest

from meterflow import cli
from meterflow.plans.catalog import all_jobs


@pytest.fixture(autouse=True)
def existing_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job_name in all_jobs():
        assert job_name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(odd_fleet, tmp_path):
    options = ["--month", "2024-03", "--save", str(tmp_path / "result")]
    assert cli.main(["month_next_minute_backtest", odd_fleet, *options]) == 0
    assert {
        f"{ts:%Y-%m}" for ts in pq.read_table(tmp_path / "result")["ts"].to_pylist()
    } == {"2024-03"}
