"""Every stage of the corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
from tripmart.llm.packing import TokenBytes
from tripmart.llm.jobs import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(letters, seed, words=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(words))


def table(spark):
    rows = [(i, text("abcdef" if i % 2 else "ghijkl", i), ("one", "two")[i % 2] if i < 60 else None, "ab"[i % 5 == 0], 1) for i in range(90)]
    odd = [(100, None, None, None, None), (101, "12 !", "one", "a", 4), (102, rows[1][1], "one", "b", 1), (103, rows[3][1] + " ann.lee@mail.example.com", None, "b", 1)]
    return spark.createDataFrame([*rows, *odd, rows[7]], SCHEMA)


def test_stages_take_effect(spark):
    names, stages = zip(*corpus_pipeline.STAGES)
    assert len(names) == 5
    docs = table(spark)
    languages, single, private, mixed, packed = stages

    told = languages(spark, docs, "")
    assert told.schema.names == docs.schema.names
    found = {r.doc_id: r.lang for r in told.collect()}
    assert set(found) == {*range(90), 102, 103}
    assert all(found[i] == ("one", "two")[i % 2] for i in range(90))

    kept = single(spark, told, "")
    assert sorted(r.doc_id for r in kept.collect()) in ([*range(90)], [*range(90), 103])

    hidden = {r.doc_id: r.text for r in private(spark, docs, "").collect()}
    assert "ann.lee" not in hidden[103] and hidden[103].startswith(text("abcdef", 3)) and hidden[100] is None
    assert all(hidden[i] == t for i, t in ((r.doc_id, r.text) for r in docs.collect()) if i != 103)

    mixture = mixed(spark, docs, "")
    assert mixture.columns == docs.columns and {tuple(r) for r in mixture.collect()} <= {tuple(r) for r in docs.collect()}

    tokens = TokenBytes(tokenizer_json())
    pieces = packed(spark, docs, "").collect()
    assert sum(r.length for r in pieces) == sum(len(tokens.encode(r.text or "")) // 4 + 1 for r in docs.collect())


def test_run_without_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
