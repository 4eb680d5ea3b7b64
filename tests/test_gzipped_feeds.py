"""Tests for gzip-compressed CSV feeds, including those written by an archive replay."""

import gzip
from dataclasses import replace

import pytest

from kerbside.archive.replay import ReplayEnvironment, select_all_batches
from kerbside.config.documents import ConfigError
from kerbside.config.feeds import AIR_QUALITY, TRIPS
from kerbside.plans.ingest import ingest, read_landing_files
from tests.comparison import collect_sorted_rows
from tests.samples import SPECS


def test_parquet_files_cannot_be_gzipped():
    with pytest.raises(ConfigError, match="gzipped"):
        replace(SPECS[TRIPS], gzipped=True)


def test_replay_writes_all_rows_as_gzipped_csv(spark, data_folder):
    replay = ReplayEnvironment(spark, str(data_folder / "sf0.001"))
    replay.deliver(select_all_batches(AIR_QUALITY))
    landing_df = read_landing_files(spark, replay.specs[AIR_QUALITY], replay.landing)
    assert all(path.endswith(".csv.gz") for path in landing_df.inputFiles())
    assert collect_sorted_rows(landing_df, "line_id") == collect_sorted_rows(
        replay.archive.table(AIR_QUALITY), "line_id"
    )
