"""Toxic documents: misspelling-tolerant lexicon matches, weighed by their context.

The lexicon is learned from labelled texts: words, and word beginnings shared by many
inflected forms, that occur almost only in toxic documents.  It is stored as a trie.
Document words run through the trie crossed with a Levenshtein automaton of one edit,
so ``id1ot`` and ``idiott`` are found too.  The characters around each match tell
quotation from abuse.  A logistic regression turns the counts into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import add_columns
from weft.llm.training import fit_logistic, sigmoid
from weft.llm.words import SPACE, WordTable, run_hashes, runs, text_slices

BASE_TERMS = ("idiot", "moron", "scum", "stupid", "loser", "pathetic", "worthless", "disgusting", "clown", "trash")
STEM_LENGTHS = (4, 5, 6, 7)
MIN_PRECISION = 0.8  # share of toxic documents among those that hold a term
MIN_EVIDENCE = 14.0  # log-likelihood gain of a term; keeps chance finds out of the lexicon
MIN_FUZZY = 5  # shorter terms match only as they are written
WINDOW = 80  # bytes looked at on either side of a match
QUOTES = re.compile("[\"“”„«»]")
REPORTS = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quoted?|quoting|reported)\b", re.I)
LETTERS = re.compile(r"[^\W_]+")

SCORE = T.StructType([
    T.StructField("toxicity", T.DoubleType()),
    T.StructField("exact_matches", T.LongType()),
    T.StructField("misspelled_matches", T.LongType()),
    T.StructField("quoted_matches", T.LongType()),
])


class FuzzyTrie:
    """Terms in a trie, searched with at most one edit.

    A search state is a set of (trie node, edits so far): what a Levenshtein automaton and
    the trie reach together.  States are numbered when first met and their transitions
    kept, so a word costs one dictionary lookup per character.  A term ending in ``*``
    matches every word that begins with it, without edits.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}  # node of a whole term: whether edits are allowed
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.ends[node] = len(term) >= MIN_FUZZY
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.results: list[int] = []
        self.start = self._number(frozenset({(0, 0)}))

    def _number(self, state: frozenset) -> int:
        state = frozenset((n, e) for n, e in state if e == 0 or (n, 0) not in state)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            reached = {e for n, e in state if n in self.ends and (e == 0 or self.ends[n])}
            # a last letter of the term that the word lacks is an edit as well
            if any(e == 0 and self.ends.get(c) for n, e in state for c in self.children[n].values()):
                reached.add(1)
            self.results.append(1 if 0 in reached else 2 if reached else 0)
        return self.numbers[state]

    def _step(self, number: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[number]:
            below = self.children[node]
            if letter in below:
                reached.add((below[letter], edits))
            if edits == 0:
                reached.add((node, 1))  # an extra letter in the word
                for child in below.values():
                    reached.add((child, 1))  # another letter
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # a missing letter
        # -1: the word begins with a stem, whatever follows
        next_state = -1 if any(n in self.stems and e == 0 for n, e in reached) else self._number(frozenset(reached))
        self.steps[number][letter] = next_state
        return next_state

    def match(self, word: str) -> int:
        """1 for a term as it is written, 2 for one with an edit, 0 for neither."""
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                return 1
            if not self.states[state]:
                return 0
        return self.results[state]


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.array([2.0, 1.0, 0.5, 0.0, -3.0]))


def _features(counts: np.ndarray) -> np.ndarray:
    """From exact, misspelled and quoted counts: any exact match, and logarithms of all three."""
    return np.column_stack([counts[:, 0] > 0, np.log1p(counts)])


def _scanner(terms: list[str]):
    trie = FuzzyTrie(terms)
    known = WordTable()  # what the trie says of a word

    def judge(word: bytes) -> int:
        found = [trie.match(w) for w in LETTERS.findall(word.decode("utf-8", "replace").lower())]
        return 1 if 1 in found else max(found, default=0)

    def scan(column: pa.Array) -> np.ndarray:
        counts = np.zeros((len(column), 3), dtype=np.int64)
        for part in text_slices(column):
            starts, ends, bounds = runs(~SPACE[part.data], part.offsets)
            if not len(starts):
                continue
            kinds = known.values(
                run_hashes(part.data, starts, ends),
                lambda new: np.array([judge(part.data[starts[i]:ends[i]].tobytes()) for i in new.tolist()], dtype=np.int64))
            matches = np.flatnonzero(kinds)
            for i, row in zip(matches.tolist(), (np.searchsorted(bounds, matches, "right") - 1).tolist()):
                low, high = part.offsets[row], part.offsets[row + 1]
                before = part.data[max(low, starts[i] - WINDOW):starts[i] + 1].tobytes().decode("utf-8", "ignore")
                after = part.data[ends[i] - 1:min(high, ends[i] + WINDOW)].tobytes().decode("utf-8", "ignore")
                before, after = before.rpartition("\n")[2], after.partition("\n")[0]
                open_quote = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
                column_of = 2 if open_quote or REPORTS.search(before) else kinds[i] - 1
                counts[part.first + row, column_of] += 1
        return counts

    return scan


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words and stems (``abcd*``) that occur almost only in texts labelled 1."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    forms = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= min(STEM_LENGTHS)),
        lambda w: F.array(w, *[F.concat(F.substring(w, 1, n), F.lit("*")) for n in STEM_LENGTHS]))))
    terms = labelled.select("label", F.explode(forms).alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")).where("toxic >= 4")
    share = labelled.agg(F.avg("label")).first()[0] or 0.5
    precision = (F.col("toxic") + 0.5) / (F.col("n") + 1)
    gain = F.col("toxic") * F.log(precision / share)
    rows = terms.where((precision >= MIN_PRECISION) & (gain >= MIN_EVIDENCE)).collect()
    found = {r["term"] for r in rows}
    # the longest stem that loses no matches is the safest; what a stem covers needs no entry of its own
    counts = {r["term"]: r["toxic"] for r in rows}
    for stem in sorted((t for t in found if t.endswith("*")), key=len):
        longer = [t for t in found if t.endswith("*") and t != stem and t[:-1].startswith(stem[:-1])]
        if any(counts[t] >= counts[stem] for t in longer):
            found.discard(stem)
    stems = tuple(t[:-1] for t in found if t.endswith("*"))
    return sorted(t for t in found if t.endswith("*") or not t.startswith(stems or ("\0",)))


def fit_toxicity(labelled: DataFrame, base_terms: tuple[str, ...] = BASE_TERMS) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (1: toxic).  The rows should be a bounded sample:
    four counts for each of them come to the driver.  Without rows of both labels, the
    base terms and fixed weights are used."""
    terms = sorted(set(learn_terms(labelled)) | set(base_terms))
    rows = _counted(labelled, terms, ["label"]).collect()
    y = np.array([r["label"] for r in rows], dtype=float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(terms)
    counts = np.array([[r["exact"], r["misspelled"], r["quoted"]] for r in rows], dtype=float)
    return ToxicityModel(terms, fit_logistic(_features(counts), y))


def _counted(table: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    def start():
        scan = _scanner(terms)
        return lambda column: [pa.array(c) for c in scan(column).T]

    new = T.StructType([T.StructField(n, T.LongType()) for n in ("exact", "misspelled", "quoted")])
    return add_columns(table, "text", start, new, keep)


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and the counts of matches behind it.

    Whole texts are read.  A NULL or empty text has no matches and scores like any other
    text without them.  ``keep`` names the columns to return besides the new ones.
    """
    def start():
        scan = _scanner(model.terms)

        def score(column: pa.Array) -> list[pa.Array]:
            counts = scan(column)
            x = np.column_stack([_features(counts.astype(float)), np.ones(len(counts))])
            return [pa.array(sigmoid(x @ model.weights)), *(pa.array(c) for c in counts.T)]

        return score

    return add_columns(documents, "text", start, SCORE, keep)
