"""The command line runs a job by name and writes its result."""

import pytest

from linework.__main__ import jobs, main
from landed_helpers import DATA_ROOT, fresh_dir


def test_cli_lists_and_runs_a_job(spark, scratch, capsys):
    assert {"word_count", "top_words", "join_dept_name_lookup"} <= set(jobs())
    main(["list"])
    assert "word_count:" in capsys.readouterr().out
    out = fresh_dir(scratch, "cli")
    main(["run", "top_words", "--data", str(DATA_ROOT / "sf0.001"), "--out", out,
          "--param", "k=7"])
    assert spark.read.parquet(out).count() == 7
    with pytest.raises(Exception):
        main(["run", "top_words", "--data", str(DATA_ROOT / "sf0.001"), "--out", out])
