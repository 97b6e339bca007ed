"""tripmart: a Spark-native dimensional warehouse for taxi trip records.

The library turns raw monthly trip files and a zone list into a star schema
(five dimensions and one trip fact), checks it as distributed jobs, and answers
rollup, drill-down, slice, dice, ranking and period-over-period reports that
export as CSV. Everything is a lazy ``DataFrame -> DataFrame`` function except
the writers and the load's validation, which trigger Spark actions.

Packages:

* ``tripmart.functions`` - column expressions (durations, exact rounding,
  missing-value tests, calendar parts, distance bands).
* ``tripmart.sources`` - readers and writers (monthly Parquet, zone list,
  stored warehouse tables, single-file CSV, appends).
* ``tripmart.operators`` - reusable relational building blocks (rule
  filters with audits, dense keys, labelled rollups, star aggregation,
  ranking, constraint checks).
* ``tripmart.plans`` - the trip warehouse itself: cleaning, dimensions, the
  fact, validation, refresh, reports and the ready-to-run jobs.
* ``tripmart.streaming`` - incremental cleaning of arriving monthly files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
