"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``, works
on all documents that the one before it kept, and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` applies them to the ``documents``
table, storing every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.jobs import pseudonym_key, read_table, tokenizer_json
from tripmart.llm.language_id import UNDETERMINED, fit_profiles
from tripmart.llm.packing import pack_documents
from tripmart.llm.pseudonyms import pseudonymised
from tripmart.llm.runs import stored
from tripmart.llm.simhash_dedup import simhash_components
from tripmart.llm.source_mixing import mix_sources


def _whole(docs: DataFrame) -> Column:
    """All columns of a row as one, so that added columns cannot clash."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")


def _with(docs: DataFrame, column: str, value: Column) -> list[Column]:
    """The columns of ``docs``, read from ``doc``, with one of them replaced."""
    return [(value if c == column else F.col("doc")[c]).alias(c) for c in docs.columns]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text, as learned from the labelled
    documents. Documents without any letter have no language and go. If no document
    has a label, all stay as they are."""
    profiles = fit_profiles(docs)
    if not profiles.names:  # nothing labelled: nothing to judge by
        return docs
    found = docs.select(_whole(docs), profiles.detect(F.col("text")).alias("found"))
    return found.where(F.col("found.lang") != UNDETERMINED).select(_with(docs, "lang", F.col("found.lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every SimHash group: the one of smallest id. Documents
    without an id come last; different texts that share an id are told apart."""
    number = F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(2**63 - 1))
    key = F.struct(number.alias("number"), F.xxhash64("doc.text").alias("text"))
    keyed = docs.select(_whole(docs)).select("doc", key.alias("key"), F.col("doc.text").alias("body"))
    groups = simhash_components(keyed, "key", "body", shingle_words=3, max_bits=3)
    first = groups.where(F.col("id") == F.col("component")).select(F.col("id").alias("key")).distinct()
    return keyed.select("key", "doc").join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms of the same length in place of personal data."""
    found = docs.select(_whole(docs), pseudonymised(F.col("text"), pseudonym_key()).alias("found"))
    return found.select(_with(docs, "text", F.col("found.text")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that large sources weigh less, in random order."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a 2048-token sequence."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
