"""The command-line launcher lists the jobs and runs one into an output folder."""

from ridgeline.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "word_count_job" in names and "session_build_job" in names
    assert not any(n.startswith(("load_", "run_", "_")) for n in names)


def test_runs_a_job(spark, odd, scratch):
    assert "word_count_job" in available_jobs()
    assert main(["word_count_job", odd, f"{scratch}/out"]) == 0
    result = spark.read.parquet(f"{scratch}/out/result")
    assert result.columns == ["word", "count"] and result.count() > 0
    assert spark.read.text(f"{scratch}/out/delivered").count() == result.count()
