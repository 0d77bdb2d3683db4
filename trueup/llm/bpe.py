"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A word is encoded left to right by a transducer with bounded lookahead. A token sequence is the
byte-pair encoding of its characters exactly when each pair of neighbours is, so every prefix of
a word has one possible last token, found from the last tokens of the few prefixes before it. No
token is longer than the vocabulary's longest, so only that many prefixes can still matter: what
all of them agree on is stable and is emitted, and memory stays constant for words of any length.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from trueup.llm.tables import load

#: Texts encoded at once, which bounds what a task holds besides its input.
HELD_TEXTS = 1024
#: Memory for encoded words that a task keeps before it starts anew.
REMEMBERED_BYTES = 64 << 20
_ENTRY_BYTES = 200
#: Pairs of tokens that a task remembers.
_REMEMBERED_PAIRS = 1 << 18

_SPACE = r"\t\n\v\f\r \x85\xa0  -     　"
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class _Remembered(dict):
    """A function's results (bytes) by argument (text); forgets all of them at REMEMBERED_BYTES."""

    def __init__(self, function):
        self.function, self.room = function, REMEMBERED_BYTES

    def __missing__(self, key):
        if self.room < 0:
            self.clear()
            self.room = REMEMBERED_BYTES
        value = self[key] = self.function(key)
        self.room -= _ENTRY_BYTES + len(key) + len(value)
        return value


class WordEncoder:
    """A byte-level vocabulary with merges and a word-end mark, as read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.end: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids |= self.special
        self.tokens = [""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.tokens[i] = token
        # tokens that merging can make, by their characters: inside a word, and at its end
        made = {*byte_characters(), *(c + self.end for c in byte_characters()), *(a + b for a, b in self.ranks)}
        made &= self.ids.keys()
        self.ending = {t[:-len(self.end)]: self.ids[t] for t in made if t.endswith(self.end)} if self.end else {}
        self.inner = {t: self.ids[t] for t in made if not self.end or not t.endswith(self.end)}
        self.lookahead = max(map(len, [*self.inner, *self.ending]))
        self._pairs: dict[tuple[int, int], bool] = {}
        self._spelled: dict[int, str | bytes] = {}
        self._chars = byte_characters()
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._known = _Remembered(self._chunk_ids)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Byte-pair merging by rank; used on two tokens' characters at most."""
        while len(symbols) > 1:
            best = min(zip(symbols, symbols[1:]), key=lambda p: self.ranks.get(p, 1 << 60))
            if best not in self.ranks:
                break
            out, i = [], 0
            while i < len(symbols):
                if tuple(symbols[i:i + 2]) == best:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether merging the characters of two tokens gives these two tokens again."""
        key = (left, right)
        if (known := self._pairs.get(key)) is None:
            if len(self._pairs) >= _REMEMBERED_PAIRS:
                self._pairs.clear()
            a, b = self.tokens[left], self.tokens[right]
            ends = bool(self.end) and b.endswith(self.end)
            symbols = [*a, *(b[:-len(self.end)] if ends else b)]
            if ends:
                symbols[-1] += self.end
            known = self._pairs[key] = self._merged(symbols) == [a, b]
        return known

    def word_tokens(self, chars: Iterable[str]) -> Iterator[int]:
        """Token ids of one word, given as characters that stand for its bytes.

        Keeps the last token of the latest prefixes only. Whenever their number doubles the
        lookahead, the tokens on which all live prefixes agree are emitted.
        """
        window, last, base = "", [(-1, 0)], 0  # last[i]: token and length that end prefix base + i

        def step(tokens: dict[str, int]) -> None:
            n = len(window)
            for size in range(min(n, self.lookahead), 0, -1):
                token = tokens.get(window[n - size:])
                if token is not None and (before := last[n - size]) is not None and (
                        before[0] < 0 or self._neighbours(before[0], token)):
                    last.append((token, size))
                    return
            last.append(None)

        def chain(end: int, stop: int) -> list[int]:
            out = []
            while end > stop:
                token, size = last[end]
                out.append(token)
                end -= size
            return out[::-1]

        chars = iter(chars)
        ahead = next(chars, None)
        while ahead is not None:
            window, ahead = window + ahead, next(chars, None)
            if ahead is None and self.end:
                step(self.ending)
                break
            step(self.inner)
            if len(window) >= 4 * self.lookahead:
                live = {i for i in range(len(window) - self.lookahead + 1, len(window) + 1) if last[i]}
                while len(live) > 1:
                    far = max(live)
                    live.remove(far)
                    live.add(far - last[far][1])
                agreed = live.pop()
                if agreed:
                    yield from chain(agreed, 0)
                    window, last = window[agreed:], [(last[agreed][0], 0), *last[agreed + 1:]]
        yield from chain(len(window), 0)

    def _last_token(self, chars: str, end: int, tokens: dict[str, int], seen: dict) -> tuple[int | None, int]:
        """Last token of the word's first `end` characters and where it starts; seen: by end."""
        if end in seen:
            return seen[end]
        pairs, found = self._pairs, (None, 0)
        for start in range(max(0, end - self.lookahead), end):
            token = tokens.get(chars[start:end])
            if token is None:
                continue
            if start:
                before = self._last_token(chars, start, self.inner, seen)[0]
                fits = before is not None and pairs.get((before, token))
                if fits is None:
                    fits = self._neighbours(before, token)
                if not fits:
                    continue
            found = token, start
            break
        seen[end] = found
        return found

    def _short_word(self, chars: str) -> list[int]:
        """What word_tokens gives for a word that fits into the window; prefixes are tried as needed."""
        end, tokens, seen, out = len(chars), self.ending if self.end else self.inner, {}, []
        while end:
            token, end = self._last_token(chars, end, tokens, seen)
            out.append(token)
            tokens = self.inner
        return out[::-1]

    def _chunk_ids(self, chunk: str) -> bytes:
        """Token ids of a piece of text without white space."""
        # lower-casing is by single characters, so a final sigma has no form of its own
        plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        ids: list[int] = []
        for word in _WORD.findall(plain.lower()):
            chars = "".join([self._chars[b] for b in word.encode()])
            ids += self._short_word(chars) if len(chars) <= 4 * self.lookahead else self.word_tokens(chars)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self._split.split(text) if self._split and "<|" in text else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:  # str.split also parts at the four information separators, which are no white space here
                chunks = regex.split(f"[{_SPACE}]+", part) if _SEPARATORS.search(part) else part.split()
                out += map(self._known.__getitem__, chunks)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The vocabulary's pieces for encoded ids, separated by blanks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def text_pieces(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, token by token: bytes are held back until they complete a character."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            spelled = self._spelled.get(i) or self._spell(i)
            if isinstance(spelled, str):
                yield reader.decode(b"", True) + spelled
                reader.reset()
            else:
                yield reader.decode(spelled)
        yield reader.decode(b"", True)

    def _spell(self, i: int) -> str | bytes:
        """The bytes of a token, with a blank where it ends a word; text for a special token."""
        token = self.tokens[i]
        if token not in self.special:
            ends = bool(self.end) and token.endswith(self.end)
            byte_of = {c: b for b, c in enumerate(self._chars)}
            token = bytes(byte_of[c] for c in (token[:-len(self.end)] if ends else token)) + b" " * ends
        self._spelled[i] = token
        return token


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encoded(docs: DataFrame, vocabulary: str, schema: str, columns: Callable[[WordEncoder, list[bytes]], list[pa.Array]]) -> DataFrame:
    """doc_id and the columns of `schema`, which `columns` makes from the token ids of at most HELD_TEXTS texts at once.

    Each task has an encoder of its own. Python workers outlive their tasks, and what they kept
    would take memory from all later jobs, while most words that a task meets are new anyway.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names = None, [c.split()[0] for c in schema.split(", ")]
        for part in (b.slice(start, HELD_TEXTS) for b in batches for start in range(0, len(b), HELD_TEXTS)):
            encoder = encoder or WordEncoder(vocabulary)
            ids = [encoder.encode(t.as_py() or "") for t in part[1]]
            yield pa.RecordBatch.from_arrays([part[0], *columns(encoder, ids)], ["doc_id", *names])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(scan, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {schema}")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, token_ids (binary, little-endian unsigned 32-bit) and `decoded` for every whole text.

    decoded is the text as the vocabulary spells it: in lower case, words and marks apart. Null
    texts count as empty and have no tokens. Repeated rows give repeated rows; other columns are not
    read. `vocabulary` must be readable under the same path on every executor.
    """
    return _encoded(docs, vocabulary, "n_tokens long, token_ids binary, decoded string", lambda encoder, ids: [
        pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
        pa.array(["".join(encoder.text_pieces(np.frombuffer(i, "<u4").tolist())) for i in ids], pa.string())])


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens and digests of the token ids and of the vocabulary's pieces for them."""
    sha = lambda values: pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())
    return _encoded(load(spark, tables_dir, "documents"), vocabulary_path(), "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda encoder, ids: [pa.array([len(i) // 4 for i in ids], pa.int64()), sha(ids),
                                          sha(encoder.decode(i).encode() for i in ids)])
