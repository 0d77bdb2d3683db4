"""Finding personal data in texts, plain or disguised, and masking it.

Identifiers are found twice: in the text as written, and in a normalised copy in which
homoglyphs, spelled-out digits and at/dot disguises are undone. The normaliser records where
each normalised piece came from, so every span is reported in positions of the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.tables import load

KINDS = ("email", "ip", "card", "phone")
#: Texts masked at once, which bounds what a task holds besides its input.
HELD_TEXTS = 1024

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT_OF = {word: str(i) for i, word in enumerate(_DIGIT_WORDS)}
_DIGIT_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"

# Letters of other scripts that look like Latin ones, in the order of the second string.
_LOOKALIKES = dict(zip(
    "АВЕЅІЈКМНОРСТХУаеоріјсѕхуΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
    "ABESIJKMHOPCTXYaeopijcsxyABEZHIKMNOPTYXoav", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
_ODD_CHARS = "[！-～" + "".join(_LOOKALIKES) + _INVISIBLE + "]"

_DISGUISE = re.compile(
    r"(?P<at>(?<!\s)\s*[(\[{<]\s*at\s*[)\]}>]\s*|(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:\s+dot\s+|\s*[(\[{<]\s*dot)))"
    r"|(?P<dot>(?<!\s)\s*[(\[{<]\s*dot\s*[)\]}>]\s*|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9]))"
    rf"|(?P<digits>\b{_DIGIT_WORD}(?:[\s,-]+{_DIGIT_WORD})+\b)"
    rf"|(?P<odd>{_ODD_CHARS})", re.IGNORECASE)
_HINT = re.compile(rf"{_ODD_CHARS}|[(\[{{<]\s*(?:at|dot)\s*[)\]}}>]|\sdot\s"
                   rf"|\b{_DIGIT_WORD}[\s,-]+{_DIGIT_WORD}\b", re.IGNORECASE)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,plain:boolean>>"


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, left to right. Each '@' is tried once with all that may stand before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers written without disguise, ordered by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def normalise(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """Undo disguises: (new text, starts of its pieces, source start, source end and changed? per piece)."""
    pieces, starts, sources = [], [], []
    size = done = 0

    def add(piece: str, start: int, end: int, changed: bool) -> None:
        nonlocal size
        if piece:
            pieces.append(piece)
            starts.append(size)
            sources.append((start, end, changed))
            size += len(piece)

    for m in _DISGUISE.finditer(text):
        add(text[done:m.start()], done, m.start(), False)
        done = m.end()
        if m.lastgroup == "at":
            add("@", *m.span(), True)
        elif m.lastgroup == "dot":
            add(".", *m.span(), True)
        elif m.lastgroup == "odd":
            char = m[0]
            plain = chr(ord(char) - 0xFEE0) if "！" <= char <= "～" else _LOOKALIKES.get(char, "")
            add(plain, *m.span(), True)
        else:
            for word in re.finditer(_DIGIT_WORD, m[0], re.IGNORECASE):
                add(_DIGIT_OF[word[0].lower()], m.start() + word.start(), m.start() + word.end(), True)
    add(text[done:], done, len(text), False)
    return "".join(pieces), starts, sources


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain?) of every identifier, ordered by kind, then start.

    Disguised ones count if undoing a disguise changed them and they reach beyond the plain ones they
    overlap: those are then fragments of them, and are reported, too.
    """
    plain = plain_spans(text)
    found = [(*span, True) for span in plain]
    if _HINT.search(text):
        covered: list[list[int]] = []
        for start, end in sorted(span[1:] for span in plain):
            if covered and start <= covered[-1][1]:
                covered[-1][1] = max(covered[-1][1], end)
            else:
                covered.append([start, end])
        new, starts, sources = normalise(text)
        for kind, a, b in plain_spans(new):
            first, last = bisect_right(starts, a) - 1, bisect_right(starts, b - 1) - 1
            if not any(changed for _, _, changed in sources[first:last + 1]):
                continue
            start, end, changed = sources[first]
            start = start if changed else start + a - starts[first]
            _, end, changed = sources[last]
            end = end if changed else sources[last][0] + b - starts[last]
            before = bisect_right(covered, start, key=lambda c: c[0])
            if not before or covered[before - 1][1] < end:
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def mask(text: str) -> str:
    """The text with every identifier replaced by its kind in square brackets; overlapping ones are replaced as one."""
    out, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """doc_id and `spans` (kind, start, end in code points, plain) of every whole text of `docs`.

    Null and empty texts have no spans. Repeated rows give repeated rows; other columns are
    not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("plain", pa.bool_())]))
        names = ("kind", "start", "end", "plain")
        for batch in batches:
            spans = [[dict(zip(names, s, strict=True)) for s in find_spans(t.as_py() or "")] for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, kind)], ["doc_id", "spans"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(scan, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, spans {SPAN_TYPE}")


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` with masked texts, at most HELD_TEXTS at once."""
    for part in (b.slice(start, HELD_TEXTS) for b in batches for start in range(0, len(b), HELD_TEXTS)):
        at = part.schema.get_field_index("text")
        texts = pa.array([None if t is None else mask(t) for t in part[at].to_pylist()], pa.string())
        yield part.set_column(at, "text", texts)


def mask_documents(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` masked; a column n_chars is kept in step with the text.

    Null texts stay null; rows and other columns are unchanged.
    """
    out = docs.mapInArrow(_masked, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: identifiers by kind, a digest of the plainly written ones, and all spans as text.

    A plain fragment and the disguised identifier around it count as one.
    """
    spans = personal_data_spans(load(spark, tables_dir, "documents"))
    joined = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return spans.select(
        "doc_id",
        *[F.expr(f"aggregate(filter(spans, s -> s.kind = '{k}'), struct(0L as n, 0 as done), (found, s) -> struct("
                 "found.n + if(s.start >= found.done, 1L, 0L) as n, greatest(found.done, s.end) as done), found -> found.n)"
                 ).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.expr(joined.format("filter(spans, s -> s.plain)")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))
