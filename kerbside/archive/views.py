"""Lake layers as lazy DataFrames over an archive, for queries that need no materialized tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbside.archive.tables import Archive, repartition_small_csv
from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.config.spec import DatasetSpec, load_datasets
from kerbside.functions.text import cleaned
from kerbside.operators.dedup import build_silver_snapshot
from kerbside.operators.lookup import lookup_join
from kerbside.operators.validation import check, clean_text, filter_valid_rows
from kerbside.plans.enrichment import (
    IN_CITY,
    aggregate_hourly_city_air,
    enrich_trips,
    with_pickup_context,
    with_pickup_hour,
)
from kerbside.plans.totals import HOUR_AND_LOCATION, aggregate_trips


class ArchiveViews:
    """Lazy views of the rows that the jobs would write after loading the entire archive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Mapping[str, DatasetSpec] | None = None,
    ) -> None:
        self.archive = Archive(spark, folder)
        self.specs = specs or load_datasets()
        self._silver: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return self.archive.raw_rows(self.specs[name])

    def known(self, name: str) -> dict[str, DataFrame]:
        """Return the reference tables that a dataset's validation rules depend on."""
        return {
            dependency: self.silver(dependency)
            for dependency in self.specs[name].depends_on
        }

    def checked(self, name: str) -> DataFrame:
        """Return all raw rows, cast to their declared types and with their validation results."""
        return self._check(self.raw(name), name)

    def valid(self, name: str) -> DataFrame:
        return filter_valid_rows(self.checked(name))

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            self._silver[name] = build_silver_snapshot(
                self.valid(name), self.specs[name]
            )
        return self._silver[name]

    def city_air(self) -> DataFrame:
        """Return the city's hourly air quality without casting or merging other counties' readings.

        A correction can change a reading's county name but not the codes in its key. The pre-filter
        therefore keeps every row whose codes appear with one of the city's county names in any row.
        """
        raw_df = self.raw(AIR_QUALITY)
        spec = self.specs[AIR_QUALITY]
        county_key = (
            f"concat({cleaned('state_code')}, '/', {cleaned('county_code')}) AS _county"
        )
        city_counties_df = (
            clean_text(raw_df, spec).filter(IN_CITY).selectExpr(county_key).distinct()
        )
        candidates_df = lookup_join(
            raw_df.selectExpr("*", county_key), city_counties_df, ["_county"], "inner"
        )
        valid_df = filter_valid_rows(
            self._check(candidates_df.drop("_county"), AIR_QUALITY)
        )
        return aggregate_hourly_city_air(build_silver_snapshot(valid_df, spec))

    def gold(self) -> DataFrame:
        return enrich_trips(*map(self.silver, (TRIPS, ZONES, WEATHER)), self.city_air())

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate Silver trips by ``keys``, which may include ``pickup_hour``."""
        return aggregate_trips(with_pickup_hour(self.silver(TRIPS)), *keys)

    def zone_hour_totals(self) -> DataFrame:
        """Return Gold totals per hour and location, aggregating trips before enrichment."""
        lookup_dfs = self.silver(ZONES), self.silver(WEATHER), self.city_air()
        return with_pickup_context(self.totals(*HOUR_AND_LOCATION), *lookup_dfs)

    def _check(self, raw_df: DataFrame, name: str) -> DataFrame:
        spec = self.specs[name]
        return check(repartition_small_csv(raw_df, spec), spec, self.known(name))
