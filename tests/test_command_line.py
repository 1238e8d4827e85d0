from datetime import datetime, timezone

import pytest

from halfmile import __main__ as command_line
from halfmile.sources.store import TableStore
from tests.support.compare import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"  {name}\n" in help_text
        for name in ("site_study", "load_od", "stream_county_flows")
    )


def test_job_runs_with_parameters_and_writes_its_result(spark, awkward, tmp_path, out):
    result_path = str(tmp_path / "result")
    parameters = ["--set", "year=1999", "--set", "seg=SA02"]
    command_line.main(
        [
            "tag_untagged_rows",
            awkward.folder,
            "--out",
            out,
            "--result",
            result_path,
            *parameters,
        ]
    )
    for df in (
        spark.read.parquet(result_path),
        TableStore(spark, out).read("rac_counts"),
    ):
        assert_rows(df.filter("year = 1999").select("seg").distinct(), [("SA02",)])


def test_parses_parameter_values():
    assert command_line._parameter("year=None") == ("year", None)
    assert command_line._parameter("survey_csv=s3a://bucket/a=b.csv") == (
        "survey_csv",
        "s3a://bucket/a=b.csv",
    )
    assert command_line._parameter("at=2016-03-01T00:00Z") == (
        "at",
        datetime(2016, 3, 1, tzinfo=timezone.utc),
    )
