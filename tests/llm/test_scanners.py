"""Scanners against brute-force versions, and on long texts that once took far more than their share of time.

All credentials, addresses and pages are made up.
"""

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weft.llm.html_text import blocks_of
from weft.llm.personal_data import Finder
from weft.llm.secret_scan import ACCESS_KEY, ASSIGNED, HEX, find_secrets, highest_entropy

RNG = random.Random(12)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def seconds(work, *given):
    begin = time.perf_counter()
    work(*given)
    return time.perf_counter() - begin


@pytest.mark.parametrize("bad", [
    '<p>ok</p><a x="1" ', "<p>ok</p><a ", '<a "', "<!", "<script></script", "<b ' \" >", "<a '>\" ", "<div>x"])
def test_pages_with_broken_markup(bad):
    head = "<p>ok</p>"
    assert seconds(lambda: list(blocks_of(head + bad * (1_000_000 // len(bad))))) < 30
    # an unclosed tag is no text
    assert [b.text for b in blocks_of(f'{head}<a href="x" title="y')] == ["ok"]


@pytest.mark.parametrize("bad", ["account" + " " * 1_000_000, "IBAN" * 250_000, "account " * 125_000, "a@" * 500_000, "+1" + " " * 1_000_000])
def test_personal_data_in_long_texts(bad):
    assert seconds(Finder().spans, bad) < 10


def entropy_by_brute_force(text, window=20):
    best = 0.0
    for i in range(len(text) - window + 1):
        part = text[i:i + window]
        if not re.search(r"(.)\1{7}", part):
            best = max(best, sum(n / window * math.log2(window / n) for n in Counter(part).values()))
    return best


def test_entropy_matches_brute_force(spark):
    values = ["".join(RNG.choices(LETTERS[:k], k=n)) for k in (1, 2, 5, 62) for n in (1, 19, 20, 21, 90)]
    values += ["x" * 12 + v for v in values]
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", highest_entropy(F.col("v")).alias("e")).collect()
    for row in got:
        assert row.e == pytest.approx(entropy_by_brute_force(row.v), abs=1e-9)


def test_known_secrets_match_brute_force(spark):
    parts = ["password = 'hunter22'", "token:abc", "API_KEY=" + "k" * 9, "AKIA" + "B7" * 9, "AKIAB", "0123456789abcdef" * 2, "é", " ", "\n", "x", "secret=pass.word.9"]
    texts = ["".join(RNG.choices(parts, k=RNG.randint(0, 12))) for _ in range(200)] + [" ".join(["0123456789abcdef01234567"] * 700)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    for row in find_secrets(table).collect():
        want = [("assign", *m.span()) for m in re.finditer(ASSIGNED[0].replace("(?i:", "(?:", 1), row.text, re.I) if len(m[1]) >= ASSIGNED[1]]
        want += [(kind, *m.span()) for kind, p in (("access", ACCESS_KEY), ("hex", HEX)) for m in re.finditer(p, row.text)]
        assert sorted(tuple(s) for s in row.secrets if s.kind != "entropy") == sorted(want)


def test_secrets_in_long_texts(spark):
    def scan(text):
        return find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()

    scan("warm up")
    assert seconds(scan, "".join(RNG.choices(LETTERS, k=200_000))) < 60
    assert seconds(scan, "0123456789abcdef01234567 " * 20_000) < 60
