"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` and applies one operator, with its
production settings, to the whole table it is meant for: ``documents``
(``doc_id, text, lang, source, n_chars``), ``pages`` (``page_id, url, html``) or
``embeddings`` (``vec_id, embedding, label``), each ``<name>.parquet``.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.embedding_dedup import embedding_components, is_usable
from tripmart.llm.exact_dedup import exact_duplicates
from tripmart.llm.hard_negatives import hard_negatives
from tripmart.llm.language_id import fit_profiles
from tripmart.llm.main_text import main_texts
from tripmart.llm.ngram_scoring import score_texts
from tripmart.llm.packing import pack_documents
from tripmart.llm.pseudonyms import pseudonymised
from tripmart.llm.repeated_passages import remove_repeated_passages
from tripmart.llm.simhash_dedup import simhash_components
from tripmart.llm.source_mixing import mix_sources
from tripmart.llm.topk_search import quantised, top_inner_products
from tripmart.llm.whitening import whitened


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def hash_part(id_col: str, parts: int) -> Column:
    """True for the share 1 / ``parts`` of ids whose text has a CRC-32 divisible by
    ``parts``; these rows are held out of training. A null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts == 0


def tokenizer_json() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pseudonym_key() -> str:
    """The secret key for pseudonyms, from PSEUDONYM_KEY. Without it a public one serves
    for trials, with a warning."""
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo these pseudonyms", stacklevel=2)
    return os.environ.get("PSEUDONYM_KEY", "not a secret: set PSEUDONYM_KEY")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked at cosine 0.95 or more: links per vector, group, survivor."""
    found = embedding_components(read_table(spark, data_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_components(read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector id."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64)
    found = top_inner_products(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", hash_part("doc_id", 5))
    profiles = fit_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", profiles.detect(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced, and the number of replacements."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", pseudonymised(F.col("text"), pseudonym_key()).alias("found"))
    return found.select("doc_id", F.col("found.text").alias("text"), F.col("found.replaced").alias("replaced"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated or dropped so that large sources weigh less."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a 2048-token sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_texts(read_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    found = score_texts(read_table(spark, data_dir, "documents"), ~hash_part("doc_id", 10))
    return found.select(F.col("id").alias("doc_id"), hash_part("id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated 200-byte passage takes from each document, and a
    digest of what stays."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal but for white space: the one that stays, per document."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whole_numbers(vector: str, scale: int, offset: int = 0) -> Column:
    """Every component x of a vector as floor(scale * x) + offset."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))) + F.lit(offset))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the eight leading principal components, scaled to variance 1."""
    vectors = read_table(spark, data_dir, "embeddings").where(is_usable("embedding"))
    found = whitened(vectors.select("vec_id", whole_numbers("embedding", 1024, 100_000).alias("vector")), "vec_id", "vector", components=8)
    return found.withColumnRenamed("id", "vec_id")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Rows of another label that every hundredth vector of ``vec_id, label, embedding``
    could be taken for, beside its nearest rows of the same label."""
    usable = vectors.where(is_usable("embedding"))
    return hard_negatives(usable.select(F.col("vec_id").alias("id"), "label", whole_numbers("embedding", 256).alias("vector")), "id % 100 = 0")
