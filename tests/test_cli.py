"""The command line runs a job by module and function name."""

from churnwell.__main__ import main


def test_cli_writes_result(spark, sf_small, scratch):
    out = f"{scratch}/shape"
    main(["plans.profile:shape_query", sf_small, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows[0]["columns"] == 24 and rows[0]["rows"] > 0


def test_cli_shows_result(spark, sf_small, capsys):
    main(["plans.quality:dq_nulls_query", sf_small, "--show", "3"])
    assert "column_name" in capsys.readouterr().out
