"""Personal data in texts, disguised or not, with offsets into the original text.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text as it is.  Then small transducers rewrite the disguises people use:
look-alike characters, invisible characters, digits spelled as words, and "at"
and "dot" written out.  They keep a map from every character of the rewritten
text to the source, so what the same detectors find there is reported at its
place in the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from settlekit.llm.batches import slices

KINDS = ("email", "ip", "card", "phone")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*+\Z")
# A run of digits is read once: no search starts inside it, and none of its digits are given back.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like the Latin letter below them.
LOOK_ALIKES = dict(
    zip(
        "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοανικρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeopcyxijsdhqwABEKMHOPCTXIJSoavikpuABEZHIKMNOPTYX",
        strict=True,
    )
)
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

# A run of at least three spelled digits, perhaps after the word plus.
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + "|oh)"
SPELLED = re.compile(rf"(?i)\b(?:plus[ -]+)?{_DIGIT}(?:[ .-]+(?:{_DIGIT}|[0-9]+)){{2,}}\b")
WORD = re.compile(r"[A-Za-z]+[ ]?")
# "name (at) host", "name at host dot tld", "first.last at host.tld".  If only "at" is written out, the name must
# look like one of an address (a dot, an underscore or a digit after letters), since "look at host.tld" is prose.
_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
# The search starts at the last part of the name, and grows to the left from there: names may have many parts.
_PART = r"(?<![a-z0-9_%+-])[a-z0-9_%+-]++"
_HOST = rf"[a-z0-9-]+(?:(?:\.|{_DOT})[a-z0-9-]+)*{_DOT}[a-z]{{2,}}"
_PLAIN_HOST = r"[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,}"
ADDRESS = re.compile(
    rf"(?i){_PART}(?:{_AT}{_HOST}|\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*{_PLAIN_HOST}|@{_HOST}|(?P<bare>\s+at\s+){_PLAIN_HOST})"
    rf"|(?P<digits>(?<![0-9])[0-9]++(?:{_DOT}[0-9]++){{3}})"
)
NAME_LIKE = re.compile(rf"(?i)[a-z][a-z0-9%+]*(?:[._][a-z0-9]|[0-9]|{_DOT})")
ANY_DOT = re.compile(rf"(?i)\.|{_DOT}")
MARKS = re.compile(rf"(?i)(?P<at>{_AT})|(?P<dot>{_DOT})")
# Cheap signs, in lower-cased text, that one of the two patterns can match at all.
BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]")
AT_HOST = re.compile(r"\sat\s+[a-z0-9-]+\.[a-z0-9]")
DOT_WORD = re.compile(r"\bdot\b")
COUNTED = re.compile(rf"{_DIGIT}[ .-]+(?:{_DIGIT}|[0-9])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost addresses: the search starts at each @ and goes back over the name before it."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            found.append(("email", start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    return found


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers as they stand, leftmost and without overlap within a kind, by place and kind."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@lru_cache(maxsize=1)
def disguised_characters() -> dict[str, str]:
    """Characters that stand for an ASCII one (compatibility forms, digits of any script, look-alikes) or for none."""
    table = LOOK_ALIKES | dict.fromkeys(INVISIBLE, "")
    for point in range(0x80, 0x1FC00):
        c = chr(point)
        if (digit := unicodedata.digit(c, None)) is not None and unicodedata.category(c) == "Nd":
            table[c] = str(digit)
        elif len(plain := unicodedata.normalize("NFKC", c)) == 1 and "!" <= plain <= "~" and c not in "ªº¹²³":
            table[c] = plain
    return table


class Rewriting:
    """A text under rewriting, and where each of its characters comes from.

    ``pieces`` are (start in the text, start in the source, copied): copied
    pieces map one to one, others stand as a whole for the source up to the
    next piece.
    """

    def __init__(self, text: str):
        self.text, self.size = text, len(text)
        self.pieces = [(0, 0, True)]

    def source(self, at: int, end: bool = False) -> int:
        """Source offset of a character's start, or of its end."""
        i = bisect_right(self.pieces, (at - end, self.size + 1, True)) - 1
        start, origin, copied = self.pieces[i]
        if copied:
            return origin + at - start
        return (self.pieces[i + 1][1] if i + 1 < len(self.pieces) else self.size) if end else origin

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply edits (start, end, replacement), in order and without overlap."""
        parts, pieces, at, length = [], [], 0, 0

        def copy(start: int, end: int) -> None:
            nonlocal length
            if start == end:
                return
            first = bisect_right(self.pieces, (start, self.size + 1, True)) - 1
            for i in range(first, len(self.pieces)):
                begins, origin, copied = self.pieces[i]
                if begins >= end:
                    break
                inside = max(begins, start)
                pieces.append((length + inside - start, origin + (inside - begins if copied else 0), copied))
            parts.append(self.text[start:end])
            length += end - start

        for start, end, new in edits:
            copy(at, start)
            origin = self.source(start)
            pieces.append((length, origin, False))
            parts.append(new)
            length += len(new)
            at = end
        copy(at, len(self.text))
        if edits and at == len(self.text):
            pieces.append((length, self.size, True))
        self.text, self.pieces = "".join(parts), pieces


def spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn spelled digits into digits; the separators between them go too."""
    edits = []
    for run in SPELLED.finditer(text):
        digits = []
        for word in re.findall(r"[A-Za-z]+|[0-9]+", run[0]):
            word = word.lower()
            digits.append("+" if word == "plus" else "0" if word == "oh" else word if word.isdigit() else str(DIGIT_WORDS.index(word)))
        edits.append((*run.span(), "".join(digits)))
    return edits


def written_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where addresses with a written-out at or dot stand."""
    dots = None
    free = at = 0
    while found := ADDRESS.search(text, at):
        start = found.start()
        # If this is none, the next one may begin inside it.
        at = start + 1
        if not found["digits"]:
            if dots is None:
                dots = {m.end(): m.start() for m in ANY_DOT.finditer(text)}
            part, start = start, None
            while True:
                # The longest name counts that may stand there.
                if text[part - 1 : part] != "." and (not found["bare"] or NAME_LIKE.match(text, part)):
                    start = part
                before = end = dots.get(part, -1)
                while before > free and (text[before - 1] in "_%+-" or text[before - 1].isascii() and text[before - 1].isalnum()):
                    before -= 1
                if before == end:
                    break
                part = before
            if start is None:
                continue
        free = at = found.end()
        yield start, free


def written_marks(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn written-out at and dot inside an address into @ and full stops."""
    return [(m.start(), m.end(), "@" if m["at"] else ".") for span in written_addresses(text) for m in MARKS.finditer(text, *span)]


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that appear only once disguises are undone, at their place in ``text``."""
    rewriting = Rewriting(text)
    table = disguised_characters()
    if not text.isascii() and not table.keys().isdisjoint(text):
        rewriting.replace([(i, i + 1, table[c]) for i, c in enumerate(text) if c in table])
    if COUNTED.search(rewriting.text.lower()):
        rewriting.replace(spelled_digits(rewriting.text))
    lowered = rewriting.text.lower()
    if "dot" in lowered and DOT_WORD.search(lowered) or BRACKETED.search(lowered) or AT_HOST.search(lowered):
        rewriting.replace(written_marks(rewriting.text))
    if len(rewriting.pieces) == 1:
        return []
    found = []
    for kind, start, end in plain_identifiers(rewriting.text):
        span = (kind, rewriting.source(start), rewriting.source(end, end=True))
        if not any(k == kind and a <= span[1] and span[2] <= b for k, a, b in plain):
            found.append(span)
    return found


def find_identifiers(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``identifiers``: array of (kind, start, end, disguised) in order of place and kind.

    Offsets count code points of the whole text, the end exclusive.  Plain
    identifiers are always reported; disguised ones are added unless they lie
    within a plain one of their kind, which may be only a fragment of them.  NULL counts as the empty text.
    """
    kept = [docs.schema[c] for c in keep]
    item = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("disguised", "boolean")
    schema = T.StructType([*kept, T.StructField("identifiers", T.ArrayType(item))])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            rows = []
            for text in batch.column("__text").to_pylist():
                plain = plain_identifiers(text or "")
                more = set(disguised_identifiers(text or "", plain))
                rows.append([{"kind": s[0], "start": s[1], "end": s[2], "disguised": s in more} for s in in_order([*plain, *more])])
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(kept))), pa.array(rows, arrow)], names=schema.names)

    return docs.select(*keep, docs[text_col].alias("__text")).mapInArrow(run, schema)
