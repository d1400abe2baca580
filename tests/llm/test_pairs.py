"""Blocks in which members of a shared key are compared, and near copies dealt over many blocks."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.test_jaccard_join import groups_by_brute_force
from weft.llm import jaccard_join as jaccard_module
from weft.llm import near_duplicates as near_duplicates_module
from weft.llm import pairs
from weft.llm.jaccard_join import jaccard_groups
from weft.llm.near_duplicates import near_duplicates


def test_every_guest_meets_every_other_group(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SLICE", 4)
    members = spark.range(30).select(F.lit(7).alias("key"), "id").unionByName(spark.range(5).select(F.lit(8).alias("key"), "id"))
    groups = spark.range(20).select("id", F.lit(0).cast("long").alias("component"))  # the other ten stand alone
    open_ = pairs.open_members(members, groups)
    assert {r.key for r in open_.collect()} == {7}  # key 8 has one group only

    seats = pairs.seated(open_, True).collect()
    blocks = {}
    for r in seats:
        blocks.setdefault((r.p, r.q), []).append(r)
    met = {(x.id, y.id) for rows in blocks.values() for x in rows for y in rows if x.guest and y.resident}
    assert met == {(x, y) for x in range(20, 30) for y in range(30)}
    assert sorted(r.id for r in pairs.seated(open_, False).collect()) == list(range(30))


def test_loose_near_copies_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SLICE", 5)
    rng = random.Random(11)
    words = [str(rng.random()) for _ in range(3000)]
    texts = []
    for family in range(2):
        base = rng.choices(words, k=120)
        for _ in range(45):  # about half of the pairs of a family link
            copy = list(base)
            for place in rng.sample(range(120), rng.randint(1, 4)):
                copy[place] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(words[k:k + 200]) for k in range(0, 1000, 20)]  # a chain: each is near its neighbours only
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == groups_by_brute_force(texts, 75)


def test_near_copies_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "g h i j k l"), (2, "g h i j k l"), (None, "a b c d e f"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id) == [(1, 2, 1)] * 3 + [(2, 2, 1)]
    assert sorted(r.n_shingles for r in got if r.doc_id is None) == [0, 2]


def test_texts_just_too_different_to_link_make_few_rows(spark, monkeypatch):
    shared = " ".join(f"w{k}" for k in range(104))
    texts = [" ".join([shared, *(f"t{doc}-{k}" for k in range(21))]) for doc in range(60)]  # 100 of 142 shingles are common
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found, search = [], near_duplicates_module._plausible

    def counted(members, distinct, percent, turn):
        pairs_found = search(members, distinct, percent, turn)
        found.append((turn, pairs_found.count()))
        return pairs_found

    monkeypatch.setattr(near_duplicates_module, "_plausible", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == groups_by_brute_force(texts, 75)
    assert dict(found)[None] < 60


def test_only_texts_of_pairs_are_moved(spark, monkeypatch):
    texts = spark.range(4000).select("id", F.lit("a b c d e f").alias("text"))
    found = spark.range(0, 400, 2).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    moved, choose = [], pairs.rows_of_pairs
    monkeypatch.setattr(pairs, "rows_of_pairs", lambda *args: moved.append(choose(*args)) or moved[-1])
    assert pairs.linked_pairs(found, texts, 5, 80).count() == 200
    ids = {r.id for r in moved[0].collect()}
    assert ids >= set(range(400)) and len(ids) < 1200


def test_parity_sketches_of_any_length_never_exceed_the_difference():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 2**63, 9000, dtype=np.uint64)
    sets = [codes[:3000], codes[:5000], codes[100:5000], codes[5000:], codes[:10], codes[:0]]
    sketches = pairs.ParitySketches(pairs.lists_of([pairs.parity_sketch(s) for s in sets]))
    assert len(set(sketches.lengths)) > 2
    for x, own in enumerate(sets):
        differ = sketches.differing(x, np.arange(len(sets)))
        assert all(d <= len(np.setxor1d(own, other)) for d, other in zip(differ, sets))
        assert differ[x] == 0
    assert sketches.differing(1, np.array([3]))[0] > 2000  # nothing in common


def test_long_texts_with_one_common_passage_make_no_pairs(spark, monkeypatch):
    passage = " ".join(f"p{k}" for k in range(600))
    texts = [" ".join([passage, *(f"t{doc}-{k}" for k in range(6000))]) for doc in range(25)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    checked, check = [], jaccard_module.linked_pairs

    def counted(found, *args):
        checked.append(found.count())
        return check(found, *args)

    monkeypatch.setattr(jaccard_module, "linked_pairs", counted)
    assert {r.component_id for r in jaccard_groups(table).collect()} == set(range(25))
    assert checked == [0, 0, 0]


def test_signatures_of_many_short_texts_need_little_memory():
    column = pa.array([f"{k} b c d e f g" for k in range(10_000)])
    compute = near_duplicates_module._signatures(5)
    compute(column.slice(0, 10))
    tracemalloc.start()
    compute(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_shingles_of_many_long_texts_need_little_memory():
    column = pa.array([" ".join(f"{k}-{i}" for i in range(400)) for k in range(2000)])
    for _ in pairs.shingle_sets(column.slice(0, 10), 5):
        pass
    tracemalloc.start()
    assert sum(len(s) for s in pairs.shingle_sets(column, 5)) == 2000 * 396
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
