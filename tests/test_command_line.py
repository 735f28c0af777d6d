"""Tests for running jobs and named queries through the CLI."""

import pytest

from flowsieve.__main__ import main
from tests.support.files import write_files


def test_check_reports_status_of_each_file(spark, tmp_path, capsys):
    main(["check", write_files(tmp_path, {"a.csv": b"uid\nC1\n", "b.csv": b""})], spark)
    stdout = capsys.readouterr().out
    assert "a.csv|loaded" in stdout and "the file has no header" in stdout


def test_query_writes_result_to_parquet(spark, sample_dir, tmp_path):
    main(["query", "first_rows", sample_dir, "--result-dir", str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_saved_model_scores_new_delivery(spark, odd_dir, sample_dir, tmp_path):
    main(
        ["query", "tactic_classifier", odd_dir, "--output-dir", f"{tmp_path}/out"],
        spark,
    )
    main(
        [
            "score",
            f"{tmp_path}/out/model",
            sample_dir,
            f"{tmp_path}/scores",
            "--tactics",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/scores").dropna().count() > 100
    with pytest.raises(SystemExit, match="writes nothing"):
        main(
            ["query", "first_rows", sample_dir, "--output-dir", f"{tmp_path}/none"],
            spark,
        )


def test_unknown_query_error_lists_available_queries(spark, sample_dir):
    with pytest.raises(SystemExit, match="stage_funnel"):
        main(["query", "read_table", sample_dir], spark)
