"""Reusable relational building blocks; each returns a lazy DataFrame or Column."""

from tripmart.operators.checks import (
    CHECK_COLUMNS,
    Reference,
    RowCheck,
    duplicate_key_count,
    reference_counts,
    row_check_counts,
)
from tripmart.operators.keys import dense_ids, sequential_ids
from tripmart.operators.measures import (
    Count,
    Mean,
    MeanRatio,
    Measure,
    Sum,
    finalize,
    merge_aggregate,
    partial_aggregate,
)
from tripmart.operators.ranking import change_from_previous, rank_desc, top_k
from tripmart.operators.rollup import labelled_rollup
from tripmart.operators.rules import Rule, first_failure, keep_rows, passes, passes_all

__all__ = [
    "CHECK_COLUMNS",
    "Count",
    "Mean",
    "MeanRatio",
    "Measure",
    "Reference",
    "RowCheck",
    "Rule",
    "Sum",
    "change_from_previous",
    "dense_ids",
    "duplicate_key_count",
    "finalize",
    "first_failure",
    "keep_rows",
    "labelled_rollup",
    "merge_aggregate",
    "partial_aggregate",
    "passes",
    "passes_all",
    "rank_desc",
    "reference_counts",
    "row_check_counts",
    "sequential_ids",
    "top_k",
]
