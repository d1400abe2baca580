"""The corpus pipeline from texts to packed sequences, with repeated rows and an empty table."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

RNG = random.Random(17)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_text(n):
    return " ".join("".join(RNG.choices("aeiounrstlk", k=6)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "xx", None, len(t or "")) for i, t in rows], SCHEMA)


def test_near_copies_of_repeated_rows(spark):
    a, b, c = (made_text(60) for _ in range(3))
    docs = documents(spark, [
        (1, a), (2, a + " more"), (2, a + " more"),  # a repeated copy goes
        (3, b), (3, b), (3, None), (3, None),  # two texts of one id: each stays once
        (4, c), (4, c), (5, None), (6, ""), (None, a), (None, a)])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    want = [(1, a), (3, b), (3, None), (4, c), (5, None), (6, ""), (None, a), (None, a)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def write_tables(spark, folder, docs, labels, items):
    docs.coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages(spark, tmp_path):
    # Insults are made up for the test.
    rude = [(i, f"{made_text(40)} idiot {made_text(4)} stupid {made_text(20)}") for i in range(60)]
    clean = [(100 + i, made_text(70)) for i in range(60)]
    item, shared = made_text(30), made_text(8)
    odd = [(200, clean[0][1] + " end"), (201, f"{made_text(50)} {item} {made_text(50)}"), (202, None), (203, "")]
    odd += [(300 + i, f"{made_text(30)}\n{shared}\n{made_text(30)}") for i in range(4)]
    odd += [odd[-1]]
    labels = [(i, 1, 1) for i, _ in rude] + [(i, 1, 0) for i, _ in clean]
    write_tables(spark, tmp_path, documents(spark, rude + clean + odd), labels, [(1, item)])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    tokens = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg((F.sum(F.octet_length("ids")) / 4).alias("n")).collect()}
    assert tokens.keys() == {i for i, _ in clean} | {202, 203, 300, 301, 302, 303}
    assert tokens[202] == tokens[203] == 1
    pieces = packed.select("doc_id", "start").collect()
    assert len(pieces) == len(set(pieces))


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
