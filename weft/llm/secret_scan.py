"""Credentials in texts: known forms, and strings that look random.

Only built-in column functions are used.  Places of pattern matches come from the
lengths of the matches and of the text between them.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")  # in the order of spans with one start
ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
PART = 256  # matches
WINDOW = 20
RUN = 8  # a window with so many equal characters in a row is filler
# character class of a candidate, and the entropy in bits per character that a window must reach
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8))
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs name things
    r"^/?[a-z_-]+(/[a-z0-9_-]+)+$",  # paths
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern: ``start`` and ``end`` in characters, and the ``value`` of a group.

    Lists are only built up for ``PART`` matches at a time, as each addition copies the list.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["whole"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["whole"].isNull(), state["found"]).otherwise(
            F.concat(state["found"], F.array(found))).alias("found"))

    def parts(all_pieces: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), empty.alias("found"))
        return F.transform(F.sequence(F.lit(1), F.size(all_pieces), F.lit(PART)), lambda k: F.aggregate(
            F.slice(all_pieces, k, F.lit(PART)), first, add))

    def placed(part: Column, begin: Column) -> Column:
        return F.transform(part["found"], lambda m: F.struct(
            (m["start"] + begin).alias("start"), (m["end"] + begin).alias("end"), m["value"].alias("value")))

    def joined(found: Column) -> Column:
        begins = F.aggregate(found, F.array(F.lit(0)), lambda b, part: F.concat(b, F.array(F.element_at(b, -1) + part["at"])))
        return bound(begins, lambda b: F.flatten(F.transform(found, lambda part, k: placed(part, F.get(b, k)))))

    return F.when(F.size(whole) == 0, empty).otherwise(bound(pieces, lambda p: bound(parts(p), joined)))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of the windows of a string without filler.

    One count for each character of the alphabet is kept while the window moves.  The sum
    of n * log2(n) over the counts changes only by the characters that enter and leave.
    """
    weight = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])

    def move(state: Column, step: Column) -> Column:
        i, entering, leaving = step["i"], step["entering"], step["leaving"]
        n_in, n_out = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        same = entering == leaving
        total = F.when(same, state["total"]).otherwise(
            state["total"] + F.get(weight, n_in + 1) - F.get(weight, n_in)
            + F.when(leaving >= 0, F.get(weight, n_out - 1) - F.get(weight, n_out)).otherwise(0.0))
        counts = F.when(same, state["counts"]).otherwise(F.transform(
            state["counts"], lambda n, k: n + F.when(k == entering, 1).when(k == leaving, -1).otherwise(0)))
        run = F.when(entering == state["last"], state["run"] + 1).otherwise(1)
        filler = F.when(run >= RUN, i).otherwise(state["filler"])  # where the last one ended
        entropy = F.when((i >= window) & (i - filler > window - RUN), F.lit(log2(window)) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"),
                        entering.alias("last"), run.alias("run"), filler.alias("filler"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"),
                     F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(-window).alias("filler"))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return bound(codes, lambda all_codes: F.aggregate(F.transform(all_codes, lambda c, i: F.struct(
        (i + 1).alias("i"), c.alias("entering"), F.when(i >= window, F.get(all_codes, i - window)).otherwise(-1).alias("leaving"),
    )), start, move, lambda s: s["best"]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``: the kind, start and end of every credential in ``text``.

    Kinds: values assigned to names such as ``password`` (``assign``, with the name), access key ids
    (``access``), long hexadecimal strings (``hex``), and other strings with a window of high entropy
    (``entropy``) that no allow-list pattern explains.  Places are in characters, the end exclusive;
    spans are in order.  Whole texts are read; a NULL or empty text has no spans.  A column
    of the table that is called ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = documents.select(*[c for c in documents.columns if c.lower() != "secrets"], F.struct(
        F.filter(matches(text, ASSIGNED[0], 1), lambda m: F.char_length(m["value"]) >= ASSIGNED[1]).alias("assign"),
        matches(text, ACCESS_KEY).alias("access"), matches(text, HEX).alias("hex"),
        matches(text, CANDIDATE).alias("entropy")).alias("_found"))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end")))

    base = F.concat(*[spans(k, F.col(f"_found.{k}")) for k in KINDS[:3]])

    def random_looking(match: Column) -> Column:
        value = match["value"]
        least = F.lit(CLASSES[-1][1])
        for pattern, bits in reversed(CLASSES[:-1]):
            least = F.when(value.rlike(pattern), bits).otherwise(least)
        # a candidate holds all of a key or hexadecimal string that it touches
        fine = ~F.exists(F.col("_found.assign"), lambda b: (b["start"] < match["end"]) & (b["end"] > match["start"]))
        for pattern in (ACCESS_KEY, HEX, *ALLOWED):
            fine = fine & ~value.rlike(pattern)
        return fine & (highest_entropy(value) >= least)

    with_base = known.withColumn("_base", base)
    everything = F.array_sort(F.concat("_base", spans("entropy", F.filter("_found.entropy", random_looking))))
    names = F.array(*map(F.lit, KINDS))
    return with_base.withColumn("secrets", F.transform(everything, lambda s: F.struct(
        F.get(names, s["rank"]).alias("kind"), s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end")),
    )).drop("_found", "_base")
