"""Runs of repeated words against a comparison of all words at every distance."""

import random
import time

from weft.llm.queries import word_run_report
from weft.llm.word_runs import collapse_runs

SCHEMA = "doc_id bigint, text string, runs int, `key` string"  # the last two clash with names used inside


def runs_by_brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    runs = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "go Go go Go go Go go Go"]
    for _ in range(400):
        words = [rng.choice("aAbcdéfgh"[:rng.choice([2, 3, 9])]) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.6:
            words[rng.randrange(len(words)):0] = [rng.choice("abA") for _ in range(rng.randint(1, 7))] * rng.randint(2, 9)
        texts.append("\t ".join(words))
    table = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)] + [(None, "x " * 9, 1, "k")] * 2, SCHEMA)
    got = collapse_runs(table).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        runs, collapsed = runs_by_brute_force((row.text or "").split())
        assert ([tuple(r) for r in row.runs], row.collapsed, row.key) == (runs, collapsed, "k")


def test_the_strongest_run_is_reported(spark):
    table = spark.createDataFrame([(1, "a b " * 4 + "c " * 7 + "d " * 7), (2, "no run"), (3, None)], "doc_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in word_run_report(table).collect()}
    assert got == {1: (3, 8, 7, 1, 7000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
    assert word_run_report(table.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion(spark):
    def seconds(n):
        rows = [(1, "word " * n), (2, "some other words " * (n // 3)), (3, " ".join(str(i % 97) for i in range(n)))]
        table = spark.createDataFrame(rows, "doc_id bigint, text string")
        begin = time.perf_counter()
        assert [r.runs[0].length for r in collapse_runs(table).orderBy("doc_id").collect()] == [n, n // 3 * 3, n]
        return time.perf_counter() - begin

    seconds(1000)
    assert seconds(400_000) < 12 * seconds(100_000) + 5
