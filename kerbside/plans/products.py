"""The five data products: small summary tables that serve common queries without scanning Gold."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from kerbside.config.feeds import TRIPS
from kerbside.frames import run_in_parallel
from kerbside.functions.clock import truncate_to_day, time_literal
from kerbside.functions.means import rounded_mean, mean_state
from kerbside.functions.sql import literal
from kerbside.plans.gold import get_source_silver_table
from kerbside.plans.refresh import RefreshScope, refresh_table
from kerbside.plans.totals import refresh_hourly_demand, refresh_totals, roll_up_totals
from kerbside.storage.lake import GOLD_NAME, Lake
from kerbside.storage.run_log import utc_now
from kerbside.storage.table import Table

SCHEMA_VERSION = "1.0"

# Air quality categories: Good below 10, Moderate below 25, and Poor otherwise. Rounding prevents
# floating-point error from moving a mean that is exactly on a threshold into the lower category.
AIR_QUALITY_CATEGORY = """CASE WHEN round(air_quality_measurement, 9) < 10 THEN 'Good'
                               WHEN round(air_quality_measurement, 9) < 25 THEN 'Moderate'
                               ELSE 'Poor' END"""

TRIP_MEANS = {
    "avg_trip_distance": "distances",
    "avg_fare": "fares",
    "avg_passengers": "passengers",
}


@dataclass(frozen=True)
class DataProduct:
    """A summary table of trip counts and means, grouped by ``keys``.

    ``keys`` maps column names to SQL expressions over the totals, and ``where`` filters the totals.
    ``conditions`` defines additional means of hourly context columns. These are weighted by trip
    count, so busy hours contribute more.
    """

    name: str
    keys: Mapping[str, str]
    where: str = "true"
    conditions: Mapping[str, str] = field(default_factory=dict)
    monthly: bool = False

    def rows(self, totals_df: DataFrame) -> DataFrame:
        """Compute the product's rows from totals that contain the columns it references."""
        key_exprs = [f"{expr} AS {name}" for name, expr in self.keys.items()]
        mean_states = {
            column: mean_state(column, weight="trips")
            for column in self.conditions.values()
        }
        mean_columns = {**TRIP_MEANS, **self.conditions}
        return roll_up_totals(
            totals_df.filter(self.where), *key_exprs, **mean_states
        ).selectExpr(
            *self.keys,
            "trips AS total_trips",
            *(
                f"{rounded_mean(column)} AS {name}"
                for name, column in mean_columns.items()
            ),
        )

    def table(self, lake: Lake) -> Table:
        return lake.product(self.name, monthly=self.monthly)

    def refresh(
        self,
        lake: Lake,
        sources: Mapping[str, Table],
        read_totals: Callable[[RefreshScope], DataFrame],
    ) -> RefreshScope:
        """Recompute the stale part of the stored product and return the refreshed scope.

        ``read_totals`` supplies the input for that scope. Each row gets ``created_at``, the time of
        the product's first build, and ``refresh_time``, the time the row was written.
        """
        table, refresh_time = self.table(lake), utc_now()
        created_at = table.notes.get("created_at", refresh_time.isoformat())

        def compute(refresh: RefreshScope) -> DataFrame:
            return self.rows(read_totals(refresh)).selectExpr(
                "*",
                f"{literal(GOLD_NAME)} AS data_source",
                f"{time_literal(datetime.fromisoformat(created_at))} AS created_at",
                f"{time_literal(refresh_time)} AS refresh_time",
                f"{literal(SCHEMA_VERSION)} AS schema_version",
            )

        return refresh_table(table, sources, compute, created_at=created_at)


DAILY_MOBILITY = DataProduct(
    "daily_mobility_summary",
    {
        "day": truncate_to_day("pickup_hour"),
        "year": "year(pickup_hour)",
        "month": "month(pickup_hour)",
    },
    monthly=True,
)
ZONE_STATISTICS = DataProduct("taxi_zone_statistics", {"pickup_zone": "pickup_zone"})
WEATHER_IMPACT = DataProduct(
    "weather_impact_summary",
    {"coco": "coco"},
    where="coco IS NOT NULL",
    conditions={
        "avg_temperature": "temp",
        "avg_humidity": "rhum",
        "avg_precipitation": "prcp",
    },
)
AIR_QUALITY_IMPACT = DataProduct(
    "quality_impact_summary",
    {"air_quality_category": AIR_QUALITY_CATEGORY},
    where="air_quality_measurement IS NOT NULL",
)
BOROUGH_MOBILITY = DataProduct(
    "borough_mobility_summary", {"pickup_borough": "pickup_borough"}
)

PRODUCTS = (
    DAILY_MOBILITY,
    ZONE_STATISTICS,
    WEATHER_IMPACT,
    AIR_QUALITY_IMPACT,
    BOROUGH_MOBILITY,
)


def refresh_products(lake: Lake, gold: Table | None = None) -> dict[str, RefreshScope]:
    """Refresh all products to a Gold version, the latest by default; return each refreshed scope.

    Only the changed Gold months are read, once, to update the stored totals. The daily product is
    then overwritten for the months with new trips. The other four are fully rebuilt from the totals.
    """
    gold = gold or lake.gold()
    totals = refresh_totals(lake, gold)
    trips = get_source_silver_table(lake, gold, TRIPS)

    def refresh_product(product: DataProduct) -> RefreshScope:
        sources = {TRIPS: trips} if product is DAILY_MOBILITY else {GOLD_NAME: gold}
        return product.refresh(
            lake, sources, lambda refresh: totals.read(refresh.scope)
        )

    refreshes = run_in_parallel(lake.spark, refresh_product, PRODUCTS)
    return {
        product.name: refresh
        for product, refresh in zip(PRODUCTS, refreshes, strict=True)
    }


def refresh_daily_mobility(lake: Lake) -> RefreshScope:
    """Incrementally refresh only the daily product from the new Silver trips."""
    totals = refresh_hourly_demand(lake)
    trips = lake.silver(TRIPS).at(totals.notes[TRIPS])
    return DAILY_MOBILITY.refresh(
        lake, {TRIPS: trips}, lambda refresh: totals.read(refresh.scope)
    )
