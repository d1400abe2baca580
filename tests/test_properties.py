"""Property tests: operators against brute-force Python versions on generated rows,
and results that do not depend on how the input is partitioned."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from weft.functions.text import split_keep_inner
from weft.operators import relational
from weft.plans import pairs, scores

TEXT = st.text(alphabet=["a", "b", " ", "\t", "é", "😀", "\r"], max_size=8)


def jvm_split(line: str) -> list[str]:
    """Split at spaces, dropping trailing empty pieces (an empty line is one piece)."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=80))
def test_split_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    got = {r[0]: list(r[1]) for r in rows(df.select("i", split_keep_inner("line")))}
    assert got == {i: jvm_split(v) for i, v in enumerate(lines)}


KEYS = st.sampled_from(["a", "b", "c", None])
VALUES = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(KEYS, VALUES), max_size=30), st.lists(st.tuples(KEYS, VALUES), max_size=30))
def test_cogroup_matches_brute_force(spark, left, right):
    l_df = spark.createDataFrame(left, "k string, v bigint")
    r_df = spark.createDataFrame(right, "k string, v bigint")
    got = {r[0]: (r[1], r[2]) for r in rows(relational.cogroup(l_df, r_df, "k", "v", "v"))}
    groups = defaultdict(lambda: ([], []))
    for k, v in left:
        groups[k][0].append(v)
    for k, v in right:
        groups[k][1].append(v)

    def ordered(values):
        return tuple(sorted(values, key=lambda x: (x is not None, x if x is not None else 0)))

    assert got == {k: (ordered(a), ordered(b)) for k, (a, b) in groups.items()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(-3, 120)), min_size=1, max_size=60))
def test_top_scores_match_brute_force(spark, records):
    lines = spark.createDataFrame([(f"{n} {s}",) for n, s in records], "line string")
    got = dict(rows(scores.top_scores_per_name(scores.parse_score_lines(lines), 5)))
    by_name = defaultdict(list)
    for n, s in records:
        by_name[n].append(s)
    assert got == {n: tuple(sorted(v, reverse=True)[:5]) for n, v in by_name.items()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), st.integers(-5, 5)), min_size=1, max_size=40))
def test_secondary_sort_is_a_total_order(spark, pairs_in):
    lines = spark.createDataFrame([(f"{a} {b} ",) for a, b in pairs_in], "line string").repartition(3)
    parsed = pairs.parse_pairs(lines)
    from weft.operators.ranking import secondary_sort

    got = [(r[0], r[1]) for r in rows(secondary_sort(parsed, "first", "second"))]
    assert got == sorted(pairs_in)


FIELD = st.text(alphabet=["7", "0", "-", "+", " ", "\t", "\r", "\n", "x", "é"], max_size=6)
INT = st.one_of(st.integers(-2**33, 2**33).map(str), FIELD)


def strict_int(text: str, bits: int):
    body = text[1:] if text.startswith("-") else text
    if not body or not all(c in "0123456789" for c in body):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_score(line: str):
    fields = line.rstrip(" ").split(" ")
    if len(fields) != 2:
        return None
    score = strict_int(fields[1], 32)
    return None if score is None else (fields[0], score)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(FIELD, INT, st.sampled_from(["", " ", "  ", "\t"])), min_size=1, max_size=60))
def test_score_line_parsing_matches_brute_force(spark, parts):
    lines = [f"{name} {score}{tail}" for name, score, tail in parts] + [name for name, _, _ in parts]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    expected = Counter(p for p in map(parse_score, lines) if p is not None)
    assert Counter(rows(scores.parse_score_lines(df))) == expected


def parse_amount(line: str):
    from datetime import date

    f = line.split(",")
    if len(f) != 4 or f[1] == "":
        return None
    y, _, rest = f[0].partition("-")
    m, _, d = rest.partition("-")
    ok = (len(y) == 4 and y.isascii() and y.isdigit() and 1 <= len(m) <= 2 and m.isascii() and m.isdigit()
          and 1 <= len(d) <= 2 and d.isascii() and d.isdigit())
    if not ok:
        return None
    try:
        day = date(int(y), int(m), int(d))
    except ValueError:
        return None
    amount = strict_int(f[3], 64)
    return None if amount is None else (day, f[1], f[2], amount)


DAYS = st.sampled_from(["2026-11-9", "2026-11-09", "2026-2-30", "2026-13-1", "26-1-1", "2026-1-011", "x"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DAYS, FIELD, FIELD, INT, st.sampled_from(["", ",", ", 5"])), min_size=1, max_size=60))
def test_amount_parsing_matches_brute_force(spark, parts):
    from weft.plans import amounts

    lines = [f"{d},{u},{url},{a}{tail}" for d, u, url, a, tail in parts]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    valid, invalid = amounts.parse_amount_lines(df)
    expected = [p for p in map(parse_amount, lines) if p is not None]
    assert Counter(rows(valid)) == Counter(expected)
    assert invalid.count() == len(lines) - len(expected)


MEMBER = st.one_of(
    st.none(), st.booleans(), st.integers(-2**70, 2**70), st.floats(allow_nan=False, allow_infinity=False),
    st.text(alphabet=["A", "ü", '"', "\\", " "], max_size=4), st.just([1]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(st.sampled_from(["name", "age", "city"]), MEMBER),
                          st.sampled_from(["whole", "cut", "array"])), min_size=1, max_size=40))
def test_people_json_matches_brute_force(spark, records):
    import json

    from weft.plans import people

    lines = []
    for obj, shape in records:
        text = json.dumps(obj, ensure_ascii=False)
        lines.append(text if shape == "whole" else text[:-1] if shape == "cut" else f"[{text}]")

    def brute(line):
        try:
            value = json.loads(line)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        name = value.get("name")
        age = value.get("age")
        ok_age = type(age) is int and -(2**63) <= age < 2**63
        return (name if isinstance(name, str) else None, age if ok_age else None)

    df = spark.createDataFrame([(v,) for v in lines], "line string")
    expected = [p for p in map(brute, lines) if p is not None]
    assert Counter(rows(people.parse_people(df))) == Counter(expected)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.one_of(INT, st.just("null"), FIELD), min_size=4, max_size=7), min_size=1, max_size=50))
def test_userlog_bodies_match_brute_force(spark, bodies):
    from weft.streaming.messages import parse_userlogs

    texts = ["\t".join(b) for b in bodies]

    def brute(body):
        f = body.split("\t")
        if len(f) != 6:
            return None
        ts, page = strict_int(f[1], 64), strict_int(f[3], 64)
        user = None if f[2] == "null" else strict_int(f[2], 64)
        if ts is None or page is None or (f[2] != "null" and user is None):
            return None
        return (ts, user, page, f[4], f[5])

    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = rows(parse_userlogs(df).select("ts_millis", "user_id", "page_id", "channel", "action"))
    assert Counter(got) == Counter(p for p in map(brute, texts) if p is not None)
