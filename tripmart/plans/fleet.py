"""How long cabs wait for their next trip, and which zones share a daily rhythm."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timeparts import wall_clock_micros

HOUR = 3_600_000_000
DAY = 24 * HOUR
HOURS = 24


def _reached(events: pd.DataFrame, wait: int) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Drop-offs and pickups of a zone's day in order of time; how many cabs have come
    before each drop-off moment; and for each pickup moment how many cabs have left for
    waiting too long, and how many have come."""
    ordered = events.sort_values("at")
    drops, picks = ordered[ordered["drop"]], ordered[~ordered["drop"]]
    come = np.concatenate([[0], np.cumsum(drops["n"].to_numpy())]).astype(np.int64)
    gone = come[np.searchsorted(drops["at"].to_numpy(), picks["at"].to_numpy() - wait, "left")]
    here = come[np.searchsorted(drops["at"].to_numpy(), picks["at"].to_numpy(), "right")]
    return drops, picks, come, gone, here


def _queue(wanted: Iterable[int], gone: Iterable[int], here: Iterable[int], front: int) -> tuple[np.ndarray, np.ndarray, int]:
    """First cab and end of the cabs that each pickup moment takes from the front of the
    queue, and the front at the end."""
    first, last = [], []
    for n, low, high in zip(wanted, gone, here):
        front = max(front, low)
        first.append(front)
        front = min(front + n, high)
        last.append(front)
    return np.array(first, dtype=np.int64), np.array(last, dtype=np.int64), front


def cab_idle_time(clean: DataFrame, wait: int = HOUR) -> DataFrame:
    """Cabs set free per zone and hour of day, those that a pickup in the zone takes
    within ``wait`` microseconds, and their average minutes until then. A pickup takes
    the cab that has waited longest.

    Cabs leave the queue in the order they came, whether they are taken or drive off, so
    a zone's queue is one number: how many have left. What a day does to it is a shift
    between two limits. Days are therefore worked on side by side, first for these three
    numbers, then, with the number that the days before hand on, for the waits. A task
    gets the counts per second of one zone and day, whatever the number of trips."""
    end = lambda zone, at, drop: F.struct(F.col(zone).cast("int").alias("location_id"), wall_clock_micros(at).alias("at"), F.lit(drop).alias("drop"))
    both = F.array(end("DOLocationID", "tpep_dropoff_datetime", True), end("PULocationID", "tpep_pickup_datetime", False))
    counts = clean.select(F.inline(both)).groupBy("location_id", "drop", "at").agg(F.count(F.lit(1)).alias("n"))
    day = lambda at: F.floor(at / F.lit(DAY))
    until = F.when(F.col("drop"), F.col("at") + wait).otherwise(F.col("at"))
    seen = counts.withColumn("day", F.explode(F.sequence(day(F.col("at")), day(until))))  # a cab may wait past midnight

    def change(key: tuple, events: pd.DataFrame) -> pd.DataFrame:
        drops, picks, come, gone, here = _reached(events, wait)
        earlier = int(drops.loc[drops["at"] < key[1] * DAY, "n"].sum())
        over = int(drops.loc[drops["at"] + wait < (key[1] + 1) * DAY, "n"].sum())
        ends = [_queue(picks["n"], gone, here, front)[2] for front in (0, earlier)]
        return pd.DataFrame([(*key, int(picks["n"].sum()), *ends, over)], columns=["location_id", "day", "shift", "low", "high", "over"])

    def hand_on(days: pd.DataFrame) -> pd.DataFrame:
        fronts, front, before = [], 0, None
        days = days.sort_values("day")
        for d in days.itertuples():
            front = front if before == d.day - 1 else 0
            fronts.append(front)
            front, before = max(min(max(front + d.shift, d.low), d.high) - d.over, 0), d.day
        return days[["location_id", "day"]].assign(front=fronts)

    def waits(key: tuple, events: pd.DataFrame) -> pd.DataFrame:
        drops, picks, come, gone, here = _reached(events, wait)
        first, last, _ = _queue(picks["n"], gone, here, int(events["front"].iloc[0]))
        # Cabs between two borders came at one moment and were taken at one, if at all.
        borders = np.unique(np.concatenate([come, first, last]))
        cabs, number = borders[:-1], np.diff(borders)
        by = np.searchsorted(last, cabs, "right")
        taken = by < len(last)
        taken[taken] = first[by[taken]] <= cabs[taken]
        came = drops["at"].to_numpy()[np.searchsorted(come, cabs[taken], "right") - 1]
        idle = (picks["at"].to_numpy()[by[taken]] - came) * number[taken]
        out = np.zeros((3, HOURS), dtype=np.int64)
        own = drops[drops["at"] >= key[1] * DAY]
        np.add.at(out[0], (own["at"].to_numpy() % DAY) // HOUR, own["n"].to_numpy())
        np.add.at(out[1], came % DAY // HOUR, number[taken])
        np.add.at(out[2], came % DAY // HOUR, idle)
        return pd.DataFrame({"location_id": key[0], "hour": np.arange(HOURS), "dropoffs": out[0], "rehired": out[1], "idle": out[2]})

    cell = ["location_id", "day"]
    changes = seen.groupBy(*cell).applyInPandas(change, "location_id int, day long, shift long, low long, high long, over long")
    fronts = changes.groupBy("location_id").applyInPandas(hand_on, "location_id int, day long, front long")
    parts = seen.join(fronts, cell).groupBy(*cell).applyInPandas(waits, "location_id int, hour int, dropoffs long, rehired long, idle long")
    sums = parts.groupBy("location_id", "hour").agg(*(F.sum(c).alias(c) for c in ("dropoffs", "rehired", "idle"))).where("dropoffs > 0")
    minutes = F.col("idle") / F.nullif(F.col("rehired"), F.lit(0)) / 60_000_000
    return sums.select("location_id", "hour", "dropoffs", "rehired", minutes.alias("avg_idle_minutes"))


def group_rhythms(counts: np.ndarray, groups: int) -> np.ndarray:
    """Groups, from 1, of the rows of ``counts`` (trips per hour of day) by the shares of
    their hours: no row is nearer to another group's shares than to its own group's.

    Starts from rows that lie far apart and have many trips, then moves rows to the nearest group and
    recomputes the groups until nothing moves. Rows of equal shares count as one."""
    shape, which = np.unique(counts // np.gcd.reduce(counts, axis=1)[:, None], axis=0, return_inverse=True)
    trips = np.zeros(shape.shape, dtype=np.int64)
    np.add.at(trips, which, counts)
    shares = trips / trips.sum(1, keepdims=True)
    away = lambda centres: np.sqrt(((shares[:, None] - centres) ** 2).sum(2))
    chosen = [int(trips.sum(1).argmax())]
    while len(chosen) < min(groups, len(shares)):
        chosen.append(int((trips.sum(1) * away(shares[chosen]).min(1) ** 2).argmax()))
    group, rows = away(shares[chosen]).argmin(1), np.arange(len(shares))
    while True:
        sums = np.array([trips[group == g].sum(0) for g in range(len(chosen))])
        distance = away(sums / sums.sum(1, keepdims=True))
        nearest = distance.argmin(1)
        moves = distance[rows, group] - distance[rows, nearest] > 1e-10
        if not moves.any():
            break
        group = np.where(moves, nearest, group)
        for g in set(range(len(chosen))).difference(group):  # a group that lost all takes the row that fits worst
            shared = np.bincount(group, minlength=len(chosen))[group] > 1
            group[np.where(shared, distance[rows, group], -1).argmax()] = g
    number = np.empty(len(chosen), dtype=np.int64)
    number[np.argsort(-sums.sum(1), kind="stable")] = np.arange(1, len(chosen) + 1)
    return number[group][which]


def zone_groups(spark: SparkSession, clean: DataFrame, groups: int = 5) -> DataFrame:
    """Pickup zones in up to ``groups`` groups of like demand over the day, the group of
    most trips first.

    Trips are counted per zone and hour on the executors. The grouping itself works on
    these counts alone, 24 numbers per entry of the zone list."""
    hour = F.hour("tpep_pickup_datetime")
    counted = clean.groupBy(F.col("PULocationID").cast("int").alias("location_id")).agg(*(F.count_if(hour == h).alias(str(h)) for h in range(HOURS)))
    zones = sorted(map(tuple, counted.collect()))
    schema = "location_id int, trip_count bigint, group_no int"
    if not zones:
        return spark.createDataFrame([], schema)
    table = np.array(zones, dtype=np.int64)
    found = group_rhythms(table[:, 1:], groups)
    return spark.createDataFrame([(z[0], sum(z[1:]), int(g)) for z, g in zip(zones, found)], schema)
