"""Hand-built raw trips and zones for edge-case tests.

Every row below is made up for the tests: one valid trip, varied one field at
a time.
"""

import random
from datetime import datetime, timedelta

from tripmart.schema import RAW_TRIP_SCHEMA

BASE = {
    "source_file": "trips_2024_01",
    "VendorID": 1,
    "tpep_pickup_datetime": datetime(2024, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": datetime(2024, 1, 15, 10, 10, 0),
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.5,
    "total_amount": 13.0,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}


def trip(**changes):
    row = dict(BASE)
    if "pickup" in changes:
        p = changes.pop("pickup")
        row["tpep_pickup_datetime"] = p
        row["tpep_dropoff_datetime"] = p + timedelta(minutes=10) if p is not None else None
    if "seconds" in changes:
        s = changes.pop("seconds")
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + timedelta(seconds=s)
    row.update(changes)
    return tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)


def random_trips(n, seed=1):
    """Trips between four zones around two midnights, many of them at the same second."""
    draw = random.Random(seed)
    start = datetime(2024, 1, 30, 21)
    return [
        trip(
            pickup=start + timedelta(minutes=draw.choice([0, 5, 60, draw.randrange(2000)]), seconds=draw.choice([0, 0, draw.randrange(60)])),
            seconds=draw.choice([60, 300, 3600, draw.randrange(60, 9000)]),
            PULocationID=draw.choice([1, 1, 2, 3, 9]),
            DOLocationID=draw.choice([1, 1, 2, 4]),
            passenger_count=float(draw.randrange(1, 7)),
            fare_amount=draw.choice([9.5, 10.0, 10.5, 11.01, 80.0]),
            trip_distance=draw.choice([0.5, 2.0, 7.5]),
            source_file=draw.choice(["trips_2024_01", "trips_2024_02"]),
        )
        for _ in range(n)
    ]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def zone_frame(spark, rows=None):
    """Zones 1..5 in two boroughs unless ``rows`` is given."""
    rows = rows or [(i, "Eastmere" if i % 2 else "Westvale", f"Zone {i}") for i in range(1, 6)]
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string")
