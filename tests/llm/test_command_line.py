"""Tests for running a job by name from the command line."""

from kerbside.llm.__main__ import main
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_corpus


def test_job_writes_output(spark, tmp_path):
    make_corpus(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["licenses", f"--tables={tmp_path}", f"--output={tmp_path}/report"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"), "labels") == [
        ("proprietary",)
    ]
