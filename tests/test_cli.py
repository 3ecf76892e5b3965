import os

from episodic.__main__ import main
from tests.fixtures import CLEAN_EPISODES, make_dumps


def write_dumps(dumps, folder):
    for name, df in dumps.as_dict().items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_build_and_job_commands(spark, scratch):
    dumps_dir = os.path.join(scratch, "dumps")
    write_dumps(make_dumps(spark), dumps_dir)
    out = os.path.join(scratch, "out")
    assert main(["build", "--dumps", dumps_dir, "--work", os.path.join(scratch, "work"), "--out", out]) == 0
    assert spark.read.parquet(os.path.join(out, "facts.parquet")).count() == 6
    result = os.path.join(scratch, "seasons")
    assert main(["job", "season_averages", "--dumps", dumps_dir, "--out", result]) == 0
    assert spark.read.parquet(result).count() == 2
    assert main(["job", "no_such_job", "--dumps", dumps_dir, "--out", result]) == 2


def test_failed_gate_exits_with_one(spark, scratch):
    dumps_dir = os.path.join(scratch, "dumps")
    bad = [("tt0001", 1, 1, 11.0, 5000, "nm001", "nm010")] + CLEAN_EPISODES[1:]
    write_dumps(make_dumps(spark, episodes=bad), dumps_dir)
    out = os.path.join(scratch, "out")
    assert main(["build", "--dumps", dumps_dir, "--work", os.path.join(scratch, "work"), "--out", out]) == 1
    assert not os.path.exists(out)
