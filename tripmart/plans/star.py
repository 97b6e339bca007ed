"""The star: five dimensions and the trip fact, as lazy DataFrames.

A :class:`Star` is either built from raw inputs (:func:`build_star`) or
opened from stored tables (:func:`open_star`); reports read both the same way
through :meth:`Star.attach_time` and :meth:`Star.in_month`.

A stored fact is keyed to ``dim_time`` by ``time_id``. A freshly built fact is
keyed by the natural hour ``(pickup_date, hour)``, which identifies the same
``dim_time`` row: the dimension holds exactly the hours of the clean trips,
with attributes that are functions of the date
(:func:`tripmart.plans.dimensions.time_attributes`). Reports on a built star
therefore need one pass over the trips, not a second one to number hours;
``time_id`` is looked up only for the numbered fact and the checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import dimensions as dims
from tripmart.plans.facts import NATURAL_TIME_KEY, PARTITION_COLUMN, fact_rows, fact_source, number_trips
from tripmart.schema import FACT_TRIP
from tripmart.sources.warehouse import WarehouseStore


@dataclass
class Star:
    dim_payment: DataFrame
    dim_service: DataFrame
    dim_pickup_location: DataFrame
    dim_dropoff_location: DataFrame
    dim_time: DataFrame
    fact: DataFrame
    time_key: tuple[str, ...] = ("time_id",)
    _keyed_fact: DataFrame | None = None
    _fact_trip: DataFrame | None = None
    clean: DataFrame | None = None

    @property
    def keyed_fact(self) -> DataFrame:
        """Every fact column but ``trip_id``, keyed by ``time_id``."""
        if self.time_key == ("time_id",):
            return self.fact
        if self._keyed_fact is None:
            self._keyed_fact = fact_rows(self.clean, self.dim_time)
        return self._keyed_fact

    @cached_property
    def fact_trip(self) -> DataFrame:
        """The fact with ``trip_id`` and the ``pickup_month`` storage column."""
        if self._fact_trip is not None:
            return self._fact_trip
        return number_trips(self.keyed_fact)

    @property
    def fact_source(self) -> DataFrame:
        """Fact rows before narrowing casts (built stars only)."""
        if self.clean is None:
            raise ValueError("source values are only known for a star built from clean trips")
        return fact_source(self.clean)

    def attach_time(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """``df`` (holding the time key) with the given ``dim_time`` columns."""
        if self.time_key == ("time_id",):
            return df.join(F.broadcast(self.dim_time.select("time_id", *cols)), "time_id")
        attrs = dims.time_attributes()
        return df.select("*", *[attrs[c].alias(c) for c in cols if c not in df.columns])

    def in_month(self, df: DataFrame, month: int) -> DataFrame:
        """Fact rows whose ``dim_time`` month (of any year) is ``month``. On a
        stored fact the partition column prunes files before the key filter."""
        if PARTITION_COLUMN in df.columns:
            df = df.filter(F.pmod(F.col(PARTITION_COLUMN), F.lit(100)) == F.lit(month))
        if self.time_key == ("time_id",):
            ids = self.dim_time.filter(F.col("month") == F.lit(month)).select("time_id")
            return df.join(F.broadcast(ids), "time_id", "left_semi")
        return df.filter(F.month("pickup_date") == F.lit(month))

    def tables(self, with_ids: bool = True) -> dict[str, DataFrame]:
        """The six tables by name, in load order."""
        fact = self.fact_trip if with_ids else self.fact
        return {
            "dim_payment": self.dim_payment,
            "dim_service": self.dim_service,
            "dim_pickup_location": self.dim_pickup_location,
            "dim_dropoff_location": self.dim_dropoff_location,
            "dim_time": self.dim_time,
            "fact_trip": fact,
        }


def build_star(
    spark: SparkSession,
    clean: DataFrame,
    zones: DataFrame,
) -> Star:
    """The star from clean trips and the zone list (nothing is computed yet)."""
    location = dims.dim_location(zones)
    return Star(
        dim_payment=dims.dim_payment(spark),
        dim_service=dims.dim_service(spark),
        dim_pickup_location=location,
        dim_dropoff_location=location,
        dim_time=dims.dim_time(clean),
        fact=fact_rows(clean),
        time_key=NATURAL_TIME_KEY,
        clean=clean,
    )


def open_star(store: WarehouseStore) -> Star:
    """The star stored under a warehouse root. The fact keeps its
    ``pickup_month`` partition column so month filters prune files."""
    fact = store.read("fact_trip", with_partition_columns=True)
    return Star(
        dim_payment=store.read("dim_payment"),
        dim_service=store.read("dim_service"),
        dim_pickup_location=store.read("dim_pickup_location"),
        dim_dropoff_location=store.read("dim_dropoff_location"),
        dim_time=store.read("dim_time"),
        fact=fact.drop("trip_id"),
        _fact_trip=fact.select(*FACT_TRIP.column_names, PARTITION_COLUMN),
    )
