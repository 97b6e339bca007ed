"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.runs import stored

DRAWN_RATE = 16.0  # a higher rate is the sum of several draws, which keeps their tables short
FLATTENING = 0.5


def poisson_cdf(rate: Column) -> Column:
    """P(X <= k) of a Poisson variable for k = 0, 1, ... until it is 1 for all
    uniform numbers of 53 bits."""
    step = F.log(rate)
    start = F.struct((-rate).alias("log_p"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("cdf"))

    def add(acc: Column, k: Column) -> Column:
        total = acc["sum"] + F.exp(acc["log_p"])
        return F.struct(
            (acc["log_p"] + step - F.log(k + 1.0)).alias("log_p"), total.alias("sum"), F.concat(acc["cdf"], F.array(total)).alias("cdf")
        )

    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), start, add, lambda acc: acc["cdf"])).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict[str, float] | None, flattening: float) -> DataFrame:
    """``source, draws, cdf``: how often a document of each source should appear, as
    a number of Poisson draws and the distribution of each."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("double").alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(flattening))
    else:
        listed = F.create_map(*(F.lit(x) for source, w in weights.items() for x in (source, float(w)))) if weights else None
        weight = F.coalesce(F.element_at(listed, F.col("source").cast("string")), F.lit(0.0)) if weights else F.lit(0.0)
    weighed = sizes.withColumn("listed", weight > 0 if weights is not None else F.lit(True)).withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    totals = weighed.agg(F.sum("chars").alias("all_chars"), F.greatest(F.sum("weight"), F.lit(1e-300)).alias("all_weight"))
    rate = F.when(F.col("chars") > 0, F.col("all_chars") * F.col("weight") / F.col("all_weight") / F.nullif("chars", F.lit(0.0))).otherwise(F.col("listed").cast("double"))
    rated = weighed.join(totals, how="inner").select("source", rate.alias("rate"))
    draws = F.greatest(F.ceil(F.col("rate") / F.lit(DRAWN_RATE)), F.lit(1)).cast("int")
    return rated.withColumn("draws", draws).select("source", "draws", poisson_cdf(F.col("rate") / F.col("draws")).alias("cdf"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    flattening: float = FLATTENING,
    seed: int = 1,
) -> DataFrame:
    """Repeat and drop documents so that sources reach target shares of the text,
    then shuffle all rows.

    ``weights`` maps sources to relative shares of the characters; sources that it
    does not list get none. Without it a source's share follows its size to the
    power ``flattening``, which lifts small sources. The rows expected in total
    match the input's characters, however often a small source must be repeated.

    A document's number of copies is the inverse Poisson distribution, with its
    source's rate as the mean, at a number hashed from ``seed``, id and text (the
    sum of several such draws where the rate is high): the same rows and seed always give the same mixture, however they are partitioned.
    Returns the columns of ``docs``, one row per copy, in random order. A null
    source is a source of its own; null text has no characters. A source without any
    text takes no share, and its documents appear once on average. An empty table gives an
    empty result.
    """
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))
    # Stored, so that Spark knows its size: it then broadcasts a short list of sources
    # and does not move the documents to it.
    rates = stored(source_rates(docs, source_col, text_col, weights, flattening))
    key = F.xxhash64(F.col("doc")[id_col], F.col("doc")[text_col], F.lit(seed))
    uniform = F.shiftrightunsigned("drawn", 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("cdf", lambda p: p <= F.col("uniform")))
    drawn = whole.withColumn("drawn", key).join(rates, F.col("doc")[source_col].eqNullSafe(F.col("source")))
    draw = F.explode(F.sequence(F.lit(1), "draws")).alias("draw")
    number = F.when(F.col("draw") > 1, F.xxhash64("drawn", "draw")).otherwise(F.col("drawn")).alias("drawn")
    each = drawn.select("doc", "drawn", "cdf", draw).select("doc", number, "cdf")
    counted = each.withColumn("uniform", uniform).select("doc", "drawn", copies.alias("copies")).where("copies > 0")
    repeated = counted.select("doc", "drawn", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    shuffled = repeated.withColumn("place", F.xxhash64("drawn", "copy", F.lit(seed))).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*")
