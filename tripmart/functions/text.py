"""Text cleanup for lookup files written by spreadsheet tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value in CSV exports, as the pandas reader's default
# na_values list has them. They are matched exactly: case-sensitive, whole value,
# no trimming. The empty string is missing too.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing_token(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The value, or null when it is null or exactly one of ``tokens``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*tokens), col)
