"""Corpus jobs over the tables of a folder, each with a fixed result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.conversations import cheapest_edits, ordered_turns, repaired_turns
from weft.llm.decontamination import find_benchmark_items
from weft.llm.html_text import extract_text, train_labeller
from weft.llm.jaccard_join import jaccard_groups
from weft.llm.line_dedup import drop_repeated_lines
from weft.llm.near_duplicates import near_duplicates
from weft.llm.packing import pack_documents
from weft.llm.personal_data import find_personal_data
from weft.llm.quality import fit_quality, score_quality
from weft.llm.secret_scan import find_secrets
from weft.llm.toxicity import fit_toxicity, score_toxicity
from weft.llm.training import fold_of, labelled_texts
from weft.llm.vector_search import nearest_vectors
from weft.llm.word_runs import collapse_runs
from weft.session import staged
from weft.sources.tables import read_table

TOXICITY_SAMPLE = 12_000  # labelled documents learned from, at most
QUALITY_SAMPLE = 3_000  # the same for quality
TOXIC_FROM = 0.5
TOKENIZER = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document, and a hash of the text that is left."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_texts(documents, read_table(spark, folder, "labels"), "toxic", TOXICITY_SAMPLE))
    return score_toxicity(documents, model, ["doc_id"]).select(
        "doc_id", (fold_of("doc_id") == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "exact_matches", "misspelled_matches", "quoted_matches")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, and the one document to keep of each."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document that holds any."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    packed = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packed.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def _span_digest(found: DataFrame, spans: str, base: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, a hash of their spans, and all spans as text."""
    def text(chosen: F.Column) -> F.Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(text(F.filter(spans, lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        text(F.col(spans)).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digest(found, "secrets", ("assign", "access", "hex"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])
    return _span_digest(found, "personal_data", ("email", "ip", "card", "phone"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(labelled_texts(documents, read_table(spark, folder, "labels"), "quality", QUALITY_SAMPLE))
    return score_quality(documents, model, ["doc_id"]).select(
        "doc_id", (fold_of("doc_id") == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("id") % 50 == 0))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = extract_text(read_table(spark, folder, "pages"), train_labeller(), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that links of at least 80% common shingles lead to, for each document."""
    return jaccard_groups(read_table(spark, folder, "documents"))


def word_run_report(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each document, the strongest one, and a hash of the text without them."""
    found = collapse_runs(documents.select("doc_id", "text"), ["doc_id"])
    # fractions are compared by cross products; the first of equal ones stays
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("strongest", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Initials of all edits and a hash of the repaired turns, of rows in order of conversation and place."""
    names = ["conv_id", "audit", "repaired_sha256"]
    conversation, audit, digest = None, None, None
    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        done = []
        for conv, edit, line in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "line"))):
            if audit is None or conv != conversation:
                if audit is not None:
                    done.append((conversation, "".join(audit), digest.hexdigest()))
                conversation, audit, digest, between = conv, [], hashlib.sha256(), b""
            audit.append(edit)
            if edit != "D":
                digest.update(between + line.encode())
                between = b"\n"
        yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(
            zip(*done) if done else ((), (), ()), (kind, pa.string(), pa.string()))], names=names)
    if audit is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([conversation], type=kind), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=names)


def conversation_repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that mend it, and a hash of the result.

    ``conversations`` has the ``conv_id`` of all that are to be reported, also those without turns.
    """
    ordered = staged(ordered_turns(turns), "ordered-turns")
    edits = staged(cheapest_edits(ordered), "edits")

    # roles of neighbours: within a stretch of the sorted table, then between stretches
    stretch = F.shiftright("at", 33)
    pairs = ordered.select("conv_id", stretch.alias("part"), "at", "initial")
    following = pairs.select("conv_id", (F.col("at") - 1).alias("at"), F.col("initial").alias("next"))
    ends = pairs.groupBy("conv_id", "part").agg(F.min_by("initial", "at").alias("first"), F.max_by("initial", "at").alias("last"))
    seam = Window.partitionBy("conv_id").orderBy("part")
    seams = ends.withColumn("next", F.lead("first").over(seam)).select("conv_id", F.concat("last", "next").alias("both"))
    both = pairs.join(following, ["conv_id", "at"]).select("conv_id", F.concat("initial", "next").alias("both")).unionByName(seams)
    illegal = both.groupBy("conv_id").agg(F.count_if(~F.col("both").isin("su", "ua", "au")).alias("illegal"))

    faults = ordered.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    present = ordered.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count("turn").alias("turns"))

    lines = repaired_turns(ordered, edits).select("conv_id", "at", "step", "edit", F.when(
        F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("line"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").mapInArrow(
        _conversation_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string")
    costs = edits.where("cost IS NOT NULL").select("conv_id", "cost")
    found = conversations.select("conv_id").distinct()
    for table in (faults, present, illegal, costs, digests):
        found = found.join(table, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "conv_id", F.coalesce(F.col("span") - F.col("turns"), F.lit(0)).cast("long").alias("gaps"), *counts,
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
