"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton passes over the text once and stops at anchors: at-signs, plus
signs, digits, URL schemes and words such as ``IBAN``.  At each, a small parser reads
the item's boundaries off the characters around it and checks the item.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weft.llm.batches import add_columns

KINDS = ("email", "ip", "card", "phone", "login", "account")  # in the order of spans with one start
CUES = ("iban", "account", "acct", "passport", "ssn", "tax id", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@")
# what has been read before the number is never read again, however many blanks there are
_ACCOUNT = re.compile(r"(?:\s++(?:number|no|nr))?+\.?+\s*+(?:[:#=]\s*+)?+((?:[A-Z]{2}[0-9]{2})?[A-Z0-9]{0,34}[0-9](?:[ -]?[A-Z0-9]){5,33})\b")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or "0") <= 255


class Finder:
    """Finds the spans of one text after another.

    Of each kind, the leftmost item is taken and the search goes on after it, also when
    the item fails its check.
    """

    def __init__(self):
        import ahocorasick

        self._anchors = ahocorasick.Automaton()
        for sign in "@+0123456789":
            self._anchors.add_word(sign, (sign, 1))
        self._anchors.add_word("://", ("/", 3))
        for cue in CUES:
            for form in {cue, cue.upper(), cue.capitalize()}:
                self._anchors.add_word(form, ("cue", len(form)))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        found: list[tuple[str, int, int]] = []
        email_end = dotted_end = spaced_end = account_end = 0
        for last, (anchor, length) in self._anchors.iter(text):
            at = last - length + 1
            if anchor == "@":
                start = at
                while start > email_end and text[start - 1] in _LOCAL:
                    start -= 1
                domain = _DOMAIN.match(text, at + 1) if start < at else None
                if domain:
                    email_end = domain.end()
                    found.append(("email", start, email_end))
            elif anchor == "+":
                phone = _PHONE.match(text, at)
                if phone and 10 <= len(_digits(phone[0])) <= 15:
                    found.append(("phone", at, phone.end()))
            elif anchor == "/":
                login = _LOGIN.match(text, at)
                if login:
                    found.append(("login", at + 3, login.end() - 1))
            elif anchor == "cue":
                account = _ACCOUNT.match(text, last + 1)
                if account and account.start(1) >= account_end:
                    account_end = account.end(1)
                    found.append(("account", account.start(1), account_end))
            else:
                if at >= dotted_end:
                    dotted = _DOTTED.match(text, at)
                    dotted_end = dotted.end()
                    parts, start = dotted[0].split("."), at
                    for i in range(0, len(parts) - 3, 4):
                        end = start + sum(map(len, parts[i:i + 4])) + 3
                        if all(map(_small, parts[i:i + 4])):
                            found.append(("ip", start, end))
                        start = end + 1
                if at >= spaced_end:
                    spaced = _SPACED.match(text, at)
                    spaced_end = spaced.end() if spaced else at + 1
                    if spaced and spaced_end - at >= 14:
                        digits = _digits(spaced[0])
                        if 14 <= len(digits) <= 19 and passes_luhn(digits):
                            found.append(("card", at, spaced_end))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``personal_data``: the kind, start and end of every item in ``text``.

    Kinds are email addresses, IPv4 addresses, card numbers (Luhn), international phone
    numbers, logins in URLs and account numbers after a cue.  Places are in characters, the
    end exclusive; spans are in order and those of different kinds may overlap.  Whole
    texts are read; a NULL or empty text has no spans.
    """
    def start():
        finder = Finder()
        return lambda column: [pa.array(
            [[{"kind": k, "start": a, "end": b} for k, a, b in finder.spans(t.as_py())] if t.is_valid else [] for t in column],
            type=_ARROW)]

    return add_columns(documents, "text", start, T.StructType([T.StructField("personal_data", SPANS)]), keep)
