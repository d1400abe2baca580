"""Main text of web pages, by a recurrent network that labels every block.

A page is read as a sequence of text blocks.  Each has a vector of its tag path (tags,
classes and ids of what it lies in), its hashed words, its length and its share of
links.  A bidirectional LSTM passes over the sequence, so that a block is judged in the
context of the whole page.  The network is trained on pages composed from layout parts
whose role is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weft.llm.batches import add_columns
from weft.llm.training import sigmoid

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 48, 16
INPUTS = PATH_SIZE + WORD_SIZE + 4
CELLS = 1 << 16  # blocks labelled at once
SPACES = re.compile(r"\s+")
NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*")
MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
QUOTE_OR_END = re.compile("[>\"']")
DEPTH = 100  # open tags; one more takes the place of the last
LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SKIPPED = frozenset("script style template noscript title textarea select option button svg iframe object head".split())
RAW = frozenset("script style title textarea".split())  # tags inside them are text
IN_HEAD = frozenset("base link meta title noscript noframes style script template".split())  # any other tag ends an open head
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr "
                   "math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt mroot msub msup msubsup munder mover munderover "
                   "mmultiscripts mprescripts mpadded mphantom menclose".split())


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


@dataclass
class Tag:
    start: int
    end: int
    closing: bool = False
    name: str = ""  # empty for comments and declarations
    attributes: str = ""


def tags_of(html: str) -> Iterator[Tag]:
    """The tags of a page in order, on request from a later place on (``send``).

    One pass, whatever the page holds: markup that never ends reaches to the end of the
    page.  Where quotes don't match up to there, they count as plain characters from then on.
    """
    at, quoted = 0, True
    while found := MARKUP.search(html, at):
        comment = found[0] == "<!--"
        end = html.find("-->" if comment else ">", found.end())
        if found[2] and quoted and end >= 0:
            place = found.end()
            while (sign := QUOTE_OR_END.search(html, place)) and sign[0] != ">":
                close = html.find(sign[0], sign.end())
                place = sign.end() if close < 0 else close + 1
            quoted = sign is not None
            end = sign.start() if sign else end
        at = len(html) if end < 0 else end + (3 if comment else 1)
        tag = Tag(found.start(), at, found[1] == "/", (found[2] or "").lower(), html[found.end():end] if end >= 0 else "")
        at = (yield tag) or at


def blocks_of(html: str) -> Iterator[Block]:
    """The text blocks of a page in order.  Broken markup is read as well as it goes."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = skipped = at = 0

    def flush() -> Iterator[Block]:
        nonlocal linked
        text = SPACES.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield Block(tuple(n for _, names in stack for n in names), text, linked)
        linked = 0

    tags, jump = tags_of(html), None
    while at < len(html):
        try:
            tag = tags.send(jump)
        except StopIteration:
            tag = None
        jump = None
        text = html[at:tag.start if tag else len(html)]
        if stack and stack[-1][0] == "head" and (text.strip() or tag and tag.name and not tag.closing and tag.name not in IN_HEAD):
            stack[-1] = "body", ("<body",)  # both tags can be left out
            skipped = any(n in SKIPPED for n, _ in stack)
        if text and not skipped:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at, name = tag.end, tag.name
        if not name:
            continue
        if name == "a":
            links = 0 if tag.closing else 1
        if name in INLINE:
            continue
        if not skipped:
            yield from flush()
        if tag.closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in EMPTY and not tag.attributes.endswith("/"):
            if stack and stack[-1][0] in ("p", "li", "dt", "dd", "tr", "td", "th") and (name == stack[-1][0] or stack[-1][0] == "p"):
                stack.pop()
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(html, at)
                close = html.find(">", end.end()) if end else -1
                at = jump = close + 1 if close >= 0 else len(html)
                continue
            if name == "body":
                stack.clear()
            labels = [n.lower() for found in LABELS.findall(tag.attributes) for n in NAMES.findall("".join(found))]
            if len(stack) == DEPTH:
                stack.pop()
            stack.append((name, (f"<{name}", *labels)))
        skipped = any(n in SKIPPED for n, _ in stack)
    if not skipped:
        yield from flush()


@lru_cache(maxsize=1 << 18)
def _slot(word: str, size: int) -> int:
    return crc32(word.encode("utf-8", "replace")) % size


def block_vector(block: Block, out: np.ndarray) -> None:
    for name in block.path:
        out[_slot(name, PATH_SIZE)] = 1
    words = block.text.lower().split()
    if words:
        slots = [_slot(word, WORD_SIZE) for word in words]
        out[PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.bincount(slots, minlength=WORD_SIZE) / len(words)
    out[-4:] = np.log1p(len(words)) / 5, min(1.0, block.linked / len(block.text)), block.text[-1] in ".!?", 1


@dataclass
class Lstm:
    """One direction of the network: gates in the order input, forget, output, candidate."""

    inputs: np.ndarray
    state: np.ndarray
    reverse: bool
    kept: list = field(default_factory=list)

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        """States for ``x`` (step, page, value); where ``mask`` is 0 the state stays."""
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        driven, out = x @ self.inputs, np.zeros((*x.shape[:2], HIDDEN), dtype=np.float32)
        self.kept = []
        for t in range(len(x) - 1, -1, -1) if self.reverse else range(len(x)):
            gates = driven[t] + h @ self.state
            i, f, o = np.split(sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            new_c = f * c + i * g
            squashed = np.tanh(new_c)
            if keep:
                self.kept.append((t, h, c, i, f, o, g, squashed, m))
            h, c = m * o * squashed + (1 - m) * h, m * new_c + (1 - m) * c
            out[t] = h
        return out

    def backward(self, x: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the two weight matrices, from those of the states."""
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        dh = dc = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        for t, h, c, i, f, o, g, squashed, m in reversed(self.kept):
            dh = dh + slope[t]
            inner = m * dc + m * dh * o * (1 - squashed**2)
            gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * squashed * o * (1 - o),
                                    inner * i * (1 - g**2)], axis=1)
            d_inputs += x[t].T @ gates
            d_state += h.T @ gates
            dh, dc = (1 - m) * dh + gates @ self.state.T, (1 - m) * dc + inner * f
        return d_inputs, d_state


@dataclass
class BlockLabeller:
    ahead: Lstm
    back: Lstm
    out: np.ndarray

    def scores(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self.ahead.forward(x, mask, keep), self.back.forward(x, mask, keep)], axis=2)
        return sigmoid(states @ self.out), states

    def label(self, pages: list[list[Block]]) -> list[list[bool]]:
        """For each block of each page, whether it belongs to the main text."""
        result: list[list[bool]] = [[] for _ in pages]
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        while order and pages[order[-1]]:
            longest = len(pages[order[-1]])
            n = min(len(order), max(1, CELLS // longest))
            chosen, order = order[-n:], order[:-n]
            x, mask = batch_of([pages[i] for i in chosen])
            p = self.scores(x, mask)[0]
            for column, i in enumerate(chosen):
                result[i] = (p[:len(pages[i]), column] >= 0.5).tolist()
        return result


def batch_of(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), INPUTS), dtype=np.float32)
    mask = np.zeros((longest, len(pages)), dtype=np.float32)
    for i, page in enumerate(pages):
        mask[:len(page), i] = 1
        for t, block in enumerate(page):
            block_vector(block, x[t, i])
    return x, mask


# Layout parts that the training pages are composed of: tag, names in class or id, words in the text.
MAIN = ("article", "main", "div post", "div content", "div entry content", "section story", "div article body", "div text", "div")
ASIDE = {
    "nav": "home about contact news", "header": "login search home", "footer": "copyright rights reserved privacy terms",
    "aside": "popular latest more", "div menu": "home shop", "ul nav": "about help", "div header": "welcome", "div footer": "copyright",
    "div sidebar": "popular tags archive", "aside widget": "latest", "div ad": "buy now offer", "div ads": "sponsored",
    "div advert": "sale", "div advertisement": "free", "div banner": "discount", "div promo": "order today", "div sponsored": "partner",
    "div cookie": "we use cookies accept", "div consent": "privacy settings", "div notice": "please update your browser",
    "div alert": "notice", "div newsletter": "subscribe email", "form": "name email submit search", "div login": "password sign in",
    "div related": "read also", "div share": "share tweet", "div social": "follow us", "div breadcrumb": "home", "div popup": "close",
    "div comments": "reply says thanks", "section comments": "great post reply", "ol comment list": "agree", "div comment": "reply",
    "div disqus": "reply", "div reviews": "stars", "div toolbar": "print", "div copyright": "all rights",
}
BODY_TAGS = ("p", "p", "p", "p", "h2", "h3", "li", "blockquote", "td", "pre", "div")


def training_pages(n: int, rng: np.random.Generator) -> Iterator[tuple[list[Block], list[int]]]:
    """Made-up pages as blocks, with 1 for those of the main text."""
    letters = rng.choice(list("aeioulmnrst"), (2000, 8))
    vocabulary = np.array(["".join(w[:n]) for w, n in zip(letters, rng.integers(2, 9, len(letters)))])

    def words(count: int, known: str = "") -> str:
        own = vocabulary[rng.integers(0, len(vocabulary), count)]
        return " ".join([*own, *(known.split() if rng.random() < 0.4 else [])])

    def names(part: str) -> tuple[str, ...]:
        tag, *labels = part.split()
        extra = [words(1)] if rng.random() < 0.3 else []
        return (f"<{tag}", *labels, *extra)

    for _ in range(n):
        top, blocks, labels = ("<html", "<body"), [], []
        if rng.random() < 0.4:
            top += names(rng.choice(["div page", "div wrapper", "div container", "div site", "div main"]))
        main = names(rng.choice(MAIN))

        def aside(inside: tuple[str, ...]) -> None:
            part = str(rng.choice(list(ASIDE)))
            path, link = inside + names(part), float(rng.random() < 0.5)
            for _ in range(rng.integers(1, 7)):
                tag = rng.choice(["<li", "<p", "<div", "<span", ""])
                # comments and notices can read like the article
                text = words(int(rng.integers(1, 40 if rng.random() < 0.4 else 8)), ASIDE[part]) + rng.choice([".", ""])
                blocks.append(Block(path + ((tag,) if tag else ()) + (("<article",) if "comment" in part and rng.random() < 0.2 else ()),
                                    text, int(link * len(text))))
                labels.append(0)

        for _ in range(rng.integers(0, 4)):
            aside(top)
        if rng.random() < 0.9:
            blocks.append(Block(top + main + (("<header",) if rng.random() < 0.15 else ()) + ("<h1",), words(int(rng.integers(1, 12))), 0))
            labels.append(1)
        for _ in range(rng.integers(1, 14)):
            if rng.random() < 0.06:
                aside(top + main)
            tag = f"<{rng.choice(BODY_TAGS)}"
            text = words(int(rng.integers(1, 60))) + rng.choice([".", ".", ".", ""])
            blocks.append(Block(top + main + (tag,), text, len(text) if rng.random() < 0.03 else 0))
            labels.append(1)
        if rng.random() < 0.3:
            aside(top + main)
        for _ in range(rng.integers(0, 4)):
            aside(top)
        yield blocks, labels


def train_labeller(pages: int = 1500, epochs: int = 8, batch: int = 50, seed: int = 3) -> BlockLabeller:
    """Fit the network by Adam on composed pages; the same seed gives the same network."""
    rng = np.random.default_rng(seed)
    made = sorted(training_pages(pages, rng), key=lambda p: len(p[0]))

    def matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, 0.15, (rows, columns)).astype(np.float32)

    model = BlockLabeller(Lstm(matrix(INPUTS, 4 * HIDDEN), matrix(HIDDEN, 4 * HIDDEN), False),
                          Lstm(matrix(INPUTS, 4 * HIDDEN), matrix(HIDDEN, 4 * HIDDEN), True), matrix(2 * HIDDEN, 1)[:, 0])
    weights = [model.ahead.inputs, model.ahead.state, model.back.inputs, model.back.state, model.out]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    batches = []
    for low in range(0, len(made), batch):
        x, mask = batch_of([b for b, _ in made[low:low + batch]])
        y = np.zeros_like(mask)
        for i, (_, labels) in enumerate(made[low:low + batch]):
            y[:len(labels), i] = labels
        batches.append((x, mask, y))
    step = 0
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            x, mask, y = batches[k]
            step += 1
            p, states = model.scores(x, mask, keep=True)
            d = ((p - y) * mask / mask.sum()).astype(np.float32)
            spread = d[:, :, None] * model.out
            slopes = [*model.ahead.backward(x, spread[..., :HIDDEN]), *model.back.backward(x, spread[..., HIDDEN:]),
                      np.einsum("tb,tbh->h", d, states)]
            for w, slope, (first, second) in zip(weights, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                w -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    model.ahead.kept, model.back.kept = [], []
    return model


def extract_text(pages: DataFrame, model: BlockLabeller, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``main_text``: the blocks of the main text, joined by single spaces.

    White space inside a block becomes one space and character references are decoded.
    Nothing is cut off.  A NULL or empty page, and one without main text, gives an empty text.
    """
    def extract(column: pa.Array) -> list[pa.Array]:
        texts: list[str] = []
        for low in range(0, len(column), 256):
            blocks = [list(blocks_of(h.as_py() or "")) for h in column[low:low + 256]]
            texts += [" ".join(b.text for b, good in zip(page, chosen) if good) for page, chosen in zip(blocks, model.label(blocks))]
        return [pa.array(texts, type=pa.string())]

    return add_columns(pages, html, lambda: extract, T.StructType([T.StructField("main_text", T.StringType())]), keep)
