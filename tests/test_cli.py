import pyarrow.parquet as pq

from auditkit.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(jobs()) and "billing_audit" in listed and len(listed) >= 60


def test_runs_a_job_into_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "audit")
    assert main(["line_verdicts", sf0001, out]) == 0
    assert pq.read_table(out).num_rows == spark.read.parquet(out).count() > 0


def test_refuses_an_existing_output(spark, sf0001, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("made up for the test")
    with pytest.raises(PySparkException):
        main(["header_rows", sf0001, str(out)])
    assert (out / "keep.txt").read_text() == "made up for the test"
