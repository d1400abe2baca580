"""Lines that many documents share, kept in one document only.

Only built-in column functions are used.  Lines travel as 128-bit hashes.  The result
is a keep bitmap for each document that loses lines, as run lengths; texts never move
to find it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import staged

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
SLICES = 64  # parts that the documents of one line are dealt into
BLANKS = " \t\n\v\f\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; a NULL or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z as a-z (other letters stay)."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(trimmed) == F.char_length(trimmed)  # lower() is the faster way for ASCII
    return F.when(plain, F.lower(trimmed)).otherwise(
        F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def keep_bitmaps(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines each document keeps: ``doc_id``, ``text_hash`` and ``keep_runs``.

    A line of at least ``min_length`` characters that at least ``min_documents`` documents
    hold stays in the one with the largest ``doc_id`` and is dropped from the others.
    ``keep_runs`` is the bitmap as lengths of runs, kept and dropped in turn, beginning with
    kept; lines after the last run are kept.  Documents that keep every line have no row.
    ``text_hash`` tells rows apart that repeat a ``doc_id`` with another text.  Rows with
    a NULL ``doc_id`` count for nothing and keep everything.

    Hashes are range-partitioned and sorted by document and position, so each task passes
    over its lines once and sees first occurrences as they come.  A line's documents are
    dealt into slices before, so that one in a third of all documents fills many tasks, also
    when its rows are joined with the document that keeps it.
    """
    keys = F.transform(lines_of(F.col("text")), lambda line, i: F.struct(i.alias("position"), line_key(line).alias("key")))
    found = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.explode(keys).alias("line"),
    ).where(F.char_length("line.key") >= min_length)
    lines = staged(found.select(
        F.xxhash64("line.key").alias("h1"), F.xxhash64(F.lit(1), F.reverse("line.key")).alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"),
        "doc_id", "text_hash", F.col("line.position").alias("position"),
    ), "lines")

    ranged = lines.select("h1", "h2", "slice", "doc_id", "position").repartitionByRange("h1", "h2", "slice")
    in_order = Window.partitionBy("h1", "h2", "slice").orderBy("doc_id", "position")
    first = F.coalesce(F.lag("doc_id").over(in_order) != F.col("doc_id"), F.lit(True))
    shared = (
        ranged.withColumn("first", first).where("first")
        .groupBy("h1", "h2", "slice").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
        .groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.max("last").alias("keeper"), F.collect_list("slice").alias("slices"))
        .where(F.col("n") >= min_documents).select("h1", "h2", F.explode("slices").alias("slice"), "keeper")
    )
    dropped = lines.join(shared, ["h1", "h2", "slice"]).where("doc_id <> keeper")
    positions = dropped.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("position")).alias("at"))
    # a run of dropped lines begins after a gap and ends before one
    starts = F.filter("at", lambda p, i: (i == 0) | (F.get("at", i - 1) != p - 1))
    ends = F.filter("at", lambda p, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != p + 1))
    edges = positions.select("doc_id", "text_hash", starts.alias("starts"), ends.alias("ends"))
    runs = F.flatten(F.transform("starts", lambda s, i: F.array(
        s - F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1), F.get("ends", i) - s + 1)))
    return edges.select("doc_id", "text_hash", runs.alias("keep_runs"))


def drop_repeated_lines(documents: DataFrame, **limits: int) -> DataFrame:
    """``documents`` with shared lines left out of ``text``, and two counts.

    Adds ``n_lines`` (lines before) and ``n_dropped``; see :func:`keep_bitmaps` for what is
    dropped.  A text that loses nothing stays as it is (NULL too).
    """
    columns = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(documents, **limits).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("keep_runs").alias("_runs"))
    # ends of the runs: [0, end of the first kept run, end of the first dropped run, ...]
    ends = F.aggregate("_runs", F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
    joined = documents.join(bitmaps.withColumn("_ends", ends), (documents["doc_id"] == F.col("_id")) & (
        F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == F.col("_hash")), "left")
    split = joined.withColumn("_lines", lines_of(documents["text"]))
    pieces = F.transform(F.sequence(F.lit(0), F.size("_runs"), F.lit(2)), lambda i: F.slice(
        "_lines", F.get("_ends", i) + 1,
        F.coalesce(F.get("_ends", i + 1), F.size("_lines")) - F.get("_ends", i)))
    text = F.when(F.col("_runs").isNull(), documents["text"]).otherwise(F.array_join(F.flatten(pieces), "\n"))
    lost = F.aggregate(F.transform("_runs", lambda n, i: F.when(i % 2 == 1, n).otherwise(0)), F.lit(0), lambda a, n: a + n)
    return split.select(
        *[text.alias(c) if c.lower() == "text" else documents[f"`{c}`"] for c in columns],
        F.size("_lines").cast("long").alias("n_lines"), F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"))
