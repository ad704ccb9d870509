"""Tests for running the built-in queries from the command line."""

import pytest

from pricebars.queries import cli, notices
from tests.comparing import assert_same_rows, run_sql


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.parse_options(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert (
        "bull_bear_phases Rising and falling phases, each ended by a 20% move"
        in help_text
    )


def test_job_writes_output_tables_and_saves_result(spark, awkward_dir, tmp_path):
    output_args = [f"--output-dir={tmp_path}/tables", f"--save={tmp_path}/result"]
    cli.run(spark, cli.parse_options(["upsert_listings", awkward_dir, *output_args]))
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(saved_df, run_sql(notices.UPSERT_LISTINGS_SQL, awkward_dir))
    assert {path.name for path in (tmp_path / "tables").iterdir()} == {
        "listings",
        "quarantine",
    }
