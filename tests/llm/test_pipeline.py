"""The corpus pipeline stage by stage, on documents made up for the test."""

import random

import corpus_pipeline
from triplake.session import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts):
    docs = spark.createDataFrame([(i, t, "en", "x", None if t is None else len(t)) for i, t in texts.items()], SCHEMA)
    tables = {
        "documents": docs,
        "benchmark": spark.createDataFrame([(1, " ".join(f"question{i}" for i in range(20)))], "item_id long, text string"),
        "labels": spark.createDataFrame([(i, int("!!" not in (t or "")), 0) for i, t in texts.items()], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_acts_on_what_the_last_one_kept(spark, scratch):
    draw = random.Random(0)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = {i: " ".join(draw.choices(words, k=60)) for i in range(60)}
    junk = {i: "!! ".join(draw.choices(words[:9], k=60)).upper() for i in range(100, 140)}
    texts |= junk
    texts[200] = texts[3]
    texts[201] = " ".join(f"question{i}" for i in range(20))
    texts[202] = texts[5] + " password=abcdefghijklmnop " + " ".join(draw.choices(words, k=40))
    texts |= {203: None, 204: ""}
    write_tables(spark, scratch, texts)
    docs, left = read_table(spark, scratch, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, scratch)
        assert name == "tokens" or after.columns == docs.columns
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left.append({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    good, unique, clean, masked, tokens = left
    assert not good.keys() & junk.keys() and set(range(60)) | {200, 202} <= good.keys()
    assert good.keys() - unique.keys() == {200}
    assert unique.keys() - clean.keys() <= {201} and 201 not in clean
    assert masked[202] == texts[202].replace("password=abcdefghijklmnop", "[secret]") and masked.keys() == clean.keys()
    assert tokens == masked and docs.where("text is not null and decoded != text").isEmpty()


def test_no_documents(spark, scratch):
    write_tables(spark, scratch, {})
    assert corpus_pipeline.run(spark, scratch).count() == 0
