"""Groups of similar documents against a comparison of all pairs."""

import random
import re

from weft.llm.jaccard_join import jaccard_groups

SCHEMA = "doc_id bigint, text string, id int, `key` string"  # the last two clash with names used inside


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(texts, percent=80):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_match_brute_force(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéfgh", k=rng.randint(2, 8))) for _ in range(400)]
    common = " ".join(rng.choices(words, k=60))
    texts = [None, "", " ", "one two", "One  two", "so " * 40, "so " * 50]
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([4, 5, 6, 9, 17, 40, 130, 250]))
        if rng.random() < 0.3:
            base += common.split()  # a passage that many documents share
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            cut = rng.randint(0, len(copy) // 6)
            texts.append(" ".join(copy[cut:] if rng.random() < 0.5 else copy))
    table = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(table).collect()}
    assert got == groups_by_brute_force(texts)


def test_a_loose_chain_is_one_group(spark):
    rng = random.Random(7)
    words = [str(rng.random()) for _ in range(4000)]
    texts = [" ".join(words[k:k + 200]) for k in range(0, 3000, 20)]  # each text is near its neighbours only
    table = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)], SCHEMA)
    assert {r.component_id for r in jaccard_groups(table).collect()} == {0}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "g h i j k l"), (2, "g h i j k l"), (None, "a b c d e f"), (None, None)]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got if r.doc_id) == [(1, 2, 1)] * 3 + [(2, 2, 1)]
    assert sorted(r.n_shingles for r in got if r.doc_id is None) == [0, 2]
    assert jaccard_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
