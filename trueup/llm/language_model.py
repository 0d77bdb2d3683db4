"""Scoring texts with a language model that mixes bit predictors in the logistic domain.

The most frequent words have codes of a few bits or more, the shorter the more frequent. Each bit is
predicted from counts in several contexts: none, the last very frequent word, the last two of them,
and the last word. The predictions are mixed by weights that the bit's depth selects, learned online
over the training texts, and the result is refined by a table of how often such predictions came
true. Counts for contexts go to tables by hashes, which have more places the more there is to learn
from. All other words share one code and follow it by their own count or, if they are new, letter by
letter.

Sentences that training texts held before are predicted as a whole by how often they did, which
suits quotations and copies. The counts of words and sentences cover all training texts, grow with
them and stay distributed: only the LEXICON_WORDS most frequent words go to every task.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.tables import load
from trueup.sources.sinks import new_run_folder, tables_root

LEXICON_WORDS = 1 << 17
#: Each task holds so many bytes of a table before it writes them.
ROW_GROUP_BYTES = 1 << 24
#: Words with a code of their own, and one code for all others.
CODES = 1 << 12
#: Least words of a sentence that is counted as a whole.
SENTENCE_WORDS = 4
#: Words that serve as contexts, with one place for "none yet".
MARKS = 64
#: Least places for pairs of marks and for last words, which are hashed to them.
CONTEXTS = 256

_OTHER = CODES - 1
#: Depths of the code tree that have weights of their own; deeper ones share the last.
_DEPTHS = 16
#: Contexts of one, two and three letters; those of three are hashed.
_SPELL = (1 << 8, 1 << 12, 1 << 14)
_DISCOUNT = 0.5
_BUCKETS = 33
#: A-Z lower-cased, white space as blanks.
_PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
_RUN_TOKENS = 1 << 18
_RATE = 0.02


@dataclass
class Model:
    """What tasks need to score: counts of frequent words, counts by context, weights, refinement, spelling."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    types: int
    once: int
    #: Sentences in training texts, different ones, and those seen once.
    sentences: tuple[int, int, int] = (0, 0, 0)
    #: How often each code followed each context, by predictor.
    followers: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    refined: np.ndarray | None = None
    letters: list[tuple[np.ndarray, np.ndarray]] | None = None

    def packed(self) -> bytes:
        """The model for other processes; its tables are mostly empty and pack well."""
        return zstandard.compress(pickle.dumps(self.__dict__))

    @property
    def other_tokens(self) -> int:
        """Training tokens without a code of their own."""
        return max(1, self.tokens - int(self.counts[:_OTHER].sum()))

    @property
    def known_share(self) -> float:
        """How likely a word without a code is in training texts; words seen once tell how many are new."""
        return min(0.99, 1 - min(0.5, (self.once + 1) / (self.other_tokens + 2)))

    @property
    def contexts(self) -> tuple[int, ...]:
        """Contexts per predictor. Hashed ones double whenever training tokens grow fourfold, as the tables must fit a task."""
        hashed = max(CONTEXTS, 1 << max(0, round(np.log2(max(1, self.tokens)) / 2) - 4))
        return 1, MARKS, hashed, hashed

    @property
    def discount(self) -> float:
        """What each sentence's count gives up to new sentences."""
        _, types, once = self.sentences
        return min(0.95, max(0.05, once / max(1, types)))

    @property
    def new_sentence(self) -> float:
        """log10 probability that a sentence is told word by word."""
        total, types, _ = self.sentences
        return float(np.log10(self.discount * types / total)) if total else 0.0


@lru_cache(maxsize=1)
def unpacked(model: bytes) -> Model:
    """The model of packed(), kept for a worker's next tasks."""
    return Model(**pickle.loads(zstandard.decompress(model)))


class CodeTree:
    """Huffman codes: the inner nodes and bits on each code's way, and counts at nodes by context."""

    def __init__(self, model: Model):
        coded = model.counts[:_OTHER]
        sizes = np.ones(CODES, np.int64)
        sizes[:len(coded)] += coded
        sizes[_OTHER] = model.other_tokens
        heap = [(int(n), i) for i, n in enumerate(sizes)]
        heapq.heapify(heap)
        self.children: list[tuple[int, int]] = []
        while len(heap) > 1:
            (n, zero), (m, one) = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (n + m, CODES + len(self.children)))
            self.children.append((zero, one))
        ways: dict[int, list[int]] = {CODES + len(self.children) - 1: []}
        for i in range(len(self.children) - 1, -1, -1):
            way = ways.pop(CODES + i)
            for bit, child in enumerate(self.children[i]):
                ways[child] = [*way, 2 * i + bit]
        self.length = np.array([len(ways[i]) for i in range(CODES)])
        steps = np.zeros((self.length.max(), CODES), np.int32)
        for i in range(CODES):
            steps[:len(ways[i]), i] = ways[i]
        self.nodes, self.bits = steps >> 1, (steps & 1).astype(np.int8)
        self.branches = [self._branches(f) for f in model.followers]

    def _branches(self, followers: np.ndarray) -> np.ndarray:
        """How often bit 0 and bit 1 followed, by node and context."""
        sums = np.zeros((2 * CODES - 1, len(followers)), np.float32)
        sums[:CODES] = followers.T
        for i, (zero, one) in enumerate(self.children):
            sums[CODES + i] = sums[zero] + sums[one]
        zero, one = np.array(self.children).T
        return np.stack([sums[zero], sums[one]], 2)


@lru_cache(maxsize=1)
def _frequent(model: bytes) -> dict[bytes, int]:
    return {w: i for i, w in enumerate(unpacked(model).words[:_OTHER])}


@lru_cache(maxsize=1)
def _lexicon(model: bytes) -> dict[bytes, int]:
    return {w: i for i, w in enumerate(unpacked(model).words)}


@lru_cache(maxsize=1)
def _tree(model: bytes) -> CodeTree:
    return CodeTree(unpacked(model))


@lru_cache(maxsize=1)
def _odds(model: bytes) -> tuple[CodeTree, list[np.ndarray]]:
    """The codes, and each predictor's logarithm of odds for bit 1, by node and context.

    Scoring needs no counts besides, so they are dropped, and so are those that training left in this process.
    """
    _tree.cache_clear()
    tree, odds = CodeTree(unpacked(model)), []
    while tree.branches:
        counts = tree.branches.pop(0)
        odds.append(_stretched(counts[..., 0], counts[..., 1]))
    return tree, odds


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end mark, which is the empty word."""
    return [*(text or "").encode().lower().split(), b""]


def sentences_of(text: str | None) -> list[list[bytes]]:
    """The words of words_of by sentence, which a full stop and white space end; last, the end mark."""
    *ended, rest = (text or "").encode().translate(_PLAIN).split(b". ")
    return [*[(s + b".").split() for s in ended], rest.split(), [b""]]


def sentence_key(words: list[bytes]) -> bytes:
    """What counts a sentence in the table of word counts; no word begins with a blank."""
    return b" " + hashlib.blake2b(b" ".join(words), digest_size=8).digest()


def _runs(texts: pa.Array, rank: dict[bytes, int]) -> Iterator[tuple[int, list[list[bytes]], np.ndarray, np.ndarray]]:
    """(first row, words by text, ranks of all words or -1, start of each text) of about _RUN_TOKENS words."""
    first, run, size = 0, [], 0
    for i in range(len(texts)):
        run.append(words_of(texts[i].as_py()))
        size += len(run[-1])
        if size >= _RUN_TOKENS or i == len(texts) - 1:
            ranks = np.fromiter(map(rank.get, chain.from_iterable(run), repeat(-1)), np.int32, size)
            yield first, run, ranks, np.cumsum([0, *map(len, run)])
            first, run, size = i + 1, [], 0


def _codes(ranks: np.ndarray) -> np.ndarray:
    return np.where((ranks < 0) | (ranks > _OTHER), _OTHER, ranks).astype(np.int64)


def _contexts(codes: np.ndarray, starts: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """The context number of each word for each predictor."""
    n = len(codes)
    begin = np.repeat(starts[:-1], np.diff(starts))
    latest = np.maximum.accumulate(np.where(codes < MARKS - 1, np.arange(n), -1))
    last = np.r_[-1, latest[:-1]]
    last[last < begin] = -1
    second = np.where(last >= 0, np.r_[-1, latest[:-1]][last], -1)
    second[second < begin] = -1
    a = np.where(last >= 0, codes[last], MARKS - 1)
    b = np.where(second >= 0, codes[second], MARKS - 1)
    before = np.r_[CODES, codes[:-1]]
    before[starts[:-1]] = CODES

    def hashed(x: np.ndarray, size: int) -> np.ndarray:
        return (((x.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(16)) % np.uint32(size)).astype(np.int64)

    return [np.zeros(n, np.int64), a, hashed(a * MARKS + b, sizes[2]), hashed(before, sizes[3])]


def _stretched(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.log((one + np.float32(0.05)) / (zero + np.float32(0.05)))


def _mixed(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixed probability of bit 1, and its place in the refinement; inputs: a row per predictor."""
    stretched = np.clip(weights @ inputs, -12, 12)
    return 1 / (1 + np.exp(-stretched)), np.rint((stretched + 12) * ((_BUCKETS - 1) / 24)).astype(np.int64)


def _longest_first(tree: CodeTree, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the codes by falling length, and how many have a bit at each depth."""
    length = tree.length[codes]
    more = len(codes) - np.cumsum(np.bincount(length, minlength=len(tree.nodes) + 1))
    return np.argsort(-length, kind="stable"), more[:len(tree.nodes)]


def _learn(tree: CodeTree, weights: np.ndarray, codes: np.ndarray, contexts: list[np.ndarray], hits: np.ndarray) -> None:
    """One online step of every weight set, and counts for the refinement; each word's own count is left out."""
    order, more = _longest_first(tree, codes)
    codes, contexts = codes[order], [c[order] for c in contexts]
    for depth, n in enumerate(more.tolist()):
        if not n:
            break
        node, target, gate = tree.nodes[depth].take(codes[:n]), tree.bits[depth].take(codes[:n]), min(depth, _DEPTHS - 1)
        inputs = np.ones((len(contexts) + 1, n), np.float32)
        for i, (table, context) in enumerate(zip(tree.branches, contexts, strict=True)):
            at = 2 * (node * table.shape[1] + context[:n])
            inputs[i] = _stretched(table.take(at) - (1 - target), table.take(at + 1) - target)
        steps = max(1, n >> 14)
        for step in range(steps):
            x, bit = inputs[:, step::steps], target[step::steps]
            p, bucket = _mixed(weights[gate], x)
            hits[gate] += np.bincount(2 * bucket + bit, minlength=2 * _BUCKETS).reshape(_BUCKETS, 2)
            weights[gate] += (_RATE * 10 * (x @ (bit - p)) / len(bit) / (1 + (x * x).mean(1))).astype(np.float32)


def code_scores(model: Model, tree: CodeTree, odds: list[np.ndarray], codes: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each code in its contexts."""
    order, more = _longest_first(tree, codes)
    codes, contexts, total = codes[order], [c[order] for c in contexts], np.zeros(len(codes))
    for depth, n in enumerate(more.tolist()):
        if not n:
            break
        node, gate = tree.nodes[depth].take(codes[:n]), min(depth, _DEPTHS - 1)
        inputs = np.ones((len(contexts) + 1, n), np.float32)
        for i, (table, context) in enumerate(zip(odds, contexts, strict=True)):
            inputs[i] = table.take(node * table.shape[1] + context[:n])
        p, bucket = _mixed(model.weights[gate], inputs)
        p = np.clip((p + model.refined[gate][bucket]) / 2, 1e-6, 1 - 1e-6)
        total[:n] += np.log10(np.where(tree.bits[depth].take(codes[:n]) == 1, p, 1 - p))
    scores = np.empty(len(total))
    scores[order] = total
    return scores


def _letter_contexts(words: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """All letters of the words, closing blanks included, their contexts by order, and word starts."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
    n = len(data)
    first = np.r_[32, data[:-1]][:n]
    second = np.where(first == 32, 32, np.r_[32, 32, data[:-2]][:n])
    third = np.where(second == 32, 32, np.r_[32, 32, 32, data[:-3]][:n])
    pair = (first * 131 + second * 7919) % _SPELL[1]
    return data, [first, pair, ((first * 65537 + second * 257 + third) * 40503 >> 3) % _SPELL[2]], np.cumsum(
        [0, *[len(w) + 1 for w in words]])


def spelling_scores(letters: list[tuple[np.ndarray, np.ndarray]], words: list[bytes]) -> np.ndarray:
    """log10 probability of each word, letter by letter up to the closing blank.

    letters: by order, each letter's discounted share in its context, and the share left over,
    which goes to the next lower order.
    """
    if not words:
        return np.empty(0)
    data, contexts, starts = _letter_contexts(words)
    p = np.full(len(data), 1 / 256)
    for (shares, left), context in zip(letters, contexts, strict=True):
        p = shares.ravel()[context * 256 + data] + left[context] * p
    return np.add.reduceat(np.log10(p), starts[:-1])


def _letter_shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = counts.sum(1)
    shares = np.maximum(counts - _DISCOUNT, 0) / np.maximum(total, 1)[:, None]
    return shares.astype(np.float32), np.where(total > 0, 1 - shares.sum(1), 1)


def _summed(arrays: DataFrame, names: list[str]) -> dict[str, np.ndarray]:
    """Sums of the equally long arrays of each name, added one by one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, total = None, 0.0
        for batch in batches:
            name = batch.column("name")[:1]
            for data in batch.column("data"):
                total = total + np.frombuffer(zstandard.decompress(data.as_py()), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([name, pa.array([total.astype(np.float32).tobytes()])], ["name", "data"])

    rows = arrays.groupBy("name").applyInArrow(add, "name string, data binary").collect()
    found = {r.name: np.frombuffer(r["data"], np.float32) for r in rows}
    return {n: found[n] for n in names if n in found}


def _batches_of(name_arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"name": list(name_arrays), "data": [
        zstandard.compress(a.astype(np.float32).tobytes(), 1) for a in name_arrays.values()]})


def word_counts(docs: DataFrame) -> DataFrame:
    """word (bytes) and `times` over all texts: of words, of the end mark (empty), and of sentences (sentence_key)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch[0]:
                sentences = sentences_of(text.as_py())
                found.update(chain.from_iterable(sentences))
                found.update([sentence_key(s) for s in sentences if len(s) >= SENTENCE_WORDS])
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "times"])

    return (docs.select("text").mapInArrow(scan, "word binary, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def _is_sentence() -> Column:
    return F.expr("substring(word, 1, 1) = X'20'")


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from all texts of `docs`; returns the model and all counts. An empty table gives an untrained model."""
    spark = docs.sparkSession
    counts = _stored(word_counts(docs))
    totals = {r.sentence: (r.total, r.types, r.once) for r in counts.groupBy(_is_sentence().alias("sentence")).agg(
        F.sum("times").alias("total"), F.count(F.lit(1)).alias("types"), F.count(F.when(F.col("times") == 1, 1)).alias("once")).collect()}
    words = counts.where(~_is_sentence())
    top = words.orderBy(F.desc("times"), "word").limit(LEXICON_WORDS).toArrow()
    model = Model(top["word"].to_pylist(), top["times"].to_numpy().astype(np.int64), *totals.get(False, (0, 0, 0)),
                  sentences=totals.get(True, (0, 0, 0)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(size * 256) for size in _SPELL]
        for batch in batches:
            data, contexts, _ = _letter_contexts(batch[0].to_pylist())
            for table, context in zip(found, contexts, strict=True):
                table += np.bincount(context * 256 + data, minlength=len(table))
        yield _batches_of({str(i): t for i, t in enumerate(found)})

    orders = list(map(str, range(len(_SPELL))))
    found = _summed(words.select("word").mapInArrow(spell, "name string, data binary"), orders)
    model.letters = [_letter_shares(found.get(i, np.zeros(size * 256)).reshape(size, 256))
                     for i, size in zip(orders, _SPELL, strict=True)]

    shared = spark.sparkContext.broadcast(model.packed())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = unpacked(shared.value).contexts
        tables = [np.zeros(c * CODES) for c in sizes]
        for batch in batches:
            for _, _, ranks, starts in _runs(batch[0], _frequent(shared.value)):
                codes = _codes(ranks)
                for table, context in zip(tables, _contexts(codes, starts, sizes), strict=True):
                    table += np.bincount(context * CODES + codes, minlength=len(table))
        yield _batches_of({str(i): t for i, t in enumerate(tables)})

    found = _summed(docs.select("text").mapInArrow(count, "name string, data binary"), list(map(str, range(len(model.contexts)))))
    model.followers = [found.get(str(i), np.zeros(c * CODES, np.float32)).reshape(c, CODES) for i, c in enumerate(model.contexts)]
    model.weights = np.full((_DEPTHS, len(model.contexts) + 1), 0.3, np.float32)
    model.weights[:, -1] = 0
    counted = spark.sparkContext.broadcast(model.packed())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tree = unpacked(counted.value), _tree(counted.value)
        weights = own.weights.copy()
        hits, tokens = np.zeros((_DEPTHS, _BUCKETS, 2)), 0
        for batch in batches:
            for _, _, ranks, starts in _runs(batch[0], _frequent(counted.value)):
                codes = _codes(ranks)
                _learn(tree, weights, codes, _contexts(codes, starts, own.contexts), hits)
                tokens += len(ranks)
        yield _batches_of({"weights": weights.ravel() * float(tokens), "tokens": np.array([tokens]), "hits": hits.ravel()})

    found = _summed(docs.select("text").mapInArrow(learn, "name string, data binary"), ["weights", "tokens", "hits"])
    hits = np.zeros((_DEPTHS, _BUCKETS, 2))
    if found and found["tokens"][0]:
        model.weights = (found["weights"] / found["tokens"][0]).reshape(model.weights.shape).astype(np.float32)
        hits = found["hits"].reshape(hits.shape)
    middle = 1 / (1 + np.exp(-np.linspace(-12, 12, _BUCKETS)))
    model.refined = ((hits[:, :, 1] + 20 * middle) / (hits.sum(2) + 20)).astype(np.float32)
    return model, counts


def _other_scores(model: Model) -> np.ndarray:
    """log10 probability, after the code for others, of each word of the lexicon; 0 for those with codes."""
    scores = np.zeros(len(model.words) + 1)
    rare = model.words[_OTHER:]
    if rare:
        share, counts = model.known_share, model.counts[_OTHER:]
        scores[_OTHER:-1] = np.log10(share * counts / model.other_tokens + (1 - share) * 10 ** spelling_scores(model.letters, rare))
    return scores


def _stored(rows: DataFrame) -> DataFrame:
    """`rows`, written as a table of the run and read from there; its columns take far less space than stored rows."""
    path = new_run_folder(tables_root(rows.sparkSession), "language-model")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, learned: Column | None = None) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of `docs` (doc_id, text).

    Tokens are words and one end mark. n_known: tokens seen in training; base_score: log10 probability
    by add-one word counts; score: that of the model. learned: true for rows that training included,
    whose sentences then count only if they were seen elsewhere, too. Null texts count as empty.
    doc_id must tell rows apart; rows that share one are scored as one text would be that holds them all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.packed())
    base = float(np.log10(model.tokens + model.types + 1))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (tree, odds) = unpacked(shared.value), _odds(shared.value)
        plain, other = np.r_[np.log10(own.counts + 1.0) - base, 0], _other_scores(own)
        unlisted, full_stop = np.log10(1 - own.known_share), np.array([*[w.endswith(b".") for w in own.words], False])
        names = ["doc_id", "word", "sentence", "times", "n_tokens", "n_known", "base_score", "score"]

        def rows_of(ids: pa.Array, words: list[bytes], sentences: list[int], times: list[int], scores: np.ndarray) -> pa.RecordBatch:
            none = pa.nulls(len(ids), pa.int64())
            return pa.RecordBatch.from_arrays([
                ids, pa.array(words, pa.binary()), pa.array(sentences, pa.int64()), pa.array(times, pa.int64()), none, none,
                pa.nulls(len(ids), pa.float64()), pa.array(scores, pa.float64())], names)

        for batch in batches:
            for first, texts, ranks, starts in _runs(batch[1], _lexicon(shared.value)):
                known, codes, cut = ranks >= 0, _codes(ranks), starts[:-1]
                scores = code_scores(own, tree, odds, codes, _contexts(codes, starts, own.contexts)) + other[ranks]
                away = np.flatnonzero(~known)
                rows = np.searchsorted(starts, away, "right") - 1
                words = [texts[r][i] for r, i in zip(rows.tolist(), (away - starts[rows]).tolist(), strict=True)]
                spelled = spelling_scores(own.letters, words)
                scores[away] += unlisted + spelled

                # the same sentences as in sentences_of
                stop = full_stop[ranks]
                stop[away] = [w.endswith(b".") for w in words]
                begins = np.zeros(len(ranks) + 1, bool)
                begins[1:] = stop
                begins[starts] = begins[starts[1:] - 1] = True
                begin = np.flatnonzero(begins)
                long = np.diff(begin) >= SENTENCE_WORDS
                home = np.searchsorted(starts, begin[:-1], "right") - 1
                flat = list(chain.from_iterable(texts))
                keys = [sentence_key(flat[i:j]) for i, j in zip(begin[:-1][long].tolist(), begin[1:][long].tolist(), strict=True)]
                names_of = np.zeros(len(long), np.int64)
                names_of[long] = np.frombuffer(b"".join(k[1:] for k in keys), np.int64)
                at_home = pa.array(first + home[long])
                yield rows_of(batch[0].take(at_home), keys, names_of[long], batch[2].take(at_home).cast(pa.int64()),
                              np.add.reduceat(scores, begin[:-1])[long])
                inside = names_of[np.searchsorted(begin, away, "right") - 1].tolist()
                rare = Counter(zip(rows.tolist(), words, inside, strict=True))
                spelling = dict(zip(words, spelled.tolist(), strict=True))
                yield rows_of(batch[0].take(pa.array([first + r for r, _, _ in rare], pa.int64())), [w for _, w, _ in rare],
                              [s for _, _, s in rare], list(rare.values()), [spelling[w] for _, w, _ in rare])
                # as if training texts held no other words and no sentence; what they do hold is added later
                plainly = own.new_sentence * np.bincount(home, minlength=len(texts))
                none = pa.nulls(len(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch[0].slice(first, len(texts)), pa.array([b"\n%d" % i for i in range(first, first + len(texts))], pa.binary()), none, none,
                    pa.array(np.diff(starts)), pa.array(np.add.reduceat(known.astype(np.int64), cut)),
                    pa.array(np.add.reduceat(np.where(known, plain[ranks], -base), cut)),
                    pa.array(np.add.reduceat(scores, cut) + plainly)], names)

    rows = docs.select("doc_id", "text", F.coalesce(F.lit(False) if learned is None else learned, F.lit(False)).alias("learned"))
    # a row for each text (its `word` is a line feed and a number, which no word is), each sentence and each word outside the lexicon
    parts = rows.mapInArrow(
        scan, f"doc_id {id_type}, word binary, sentence long, times long, n_tokens long, n_known long, base_score double, score double")
    # `times` of a sentence is how many of its occurrences in training are the row's own
    held = F.when(_is_sentence(), F.col("seen") > F.col("times")).otherwise(F.col("seen") > 0)
    found = (parts.join(counts.withColumnRenamed("times", "seen"), "word", "left").where(F.col("n_tokens").isNotNull() | held)
             .select("doc_id", "sentence", _is_sentence().alias("copied"), "times", "seen", "n_tokens", "n_known", "base_score", "score")
             .repartition("doc_id"))
    whole_sentence = F.log10((F.col("seen") - F.col("times") - model.discount) / max(1, model.sentences[0])) - F.col("score") - model.new_sentence
    # words outside the lexicon were spelled as if new; those that training texts hold have their count's share, too
    share = model.known_share
    by_count = F.log10(share * F.col("seen") / model.other_tokens + (1 - share) * F.pow(F.lit(10.0), F.col("score")))
    known_word = F.col("times") * (by_count - float(np.log10(1 - share)) - F.col("score"))
    text, copied = F.col("n_tokens").isNotNull(), F.col("copied")
    by_sentence = found.select(
        "doc_id", "sentence", "copied", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.when(text, F.col("n_known")).when(copied, 0).otherwise(F.col("times")).alias("n_known"),
        F.when(text, F.col("base_score")).when(copied, 0.0).otherwise(F.col("times") * F.log10(F.col("seen") + 1)).alias("base_score"),
        F.when(text, F.col("score")).when(copied, whole_sentence).otherwise(0.0).alias("score"),
        F.when(text | copied, 0.0).otherwise(known_word).alias("words"))
    # what is predicted as a whole sentence does not depend on its words
    by_sentence = by_sentence.groupBy("doc_id", "sentence").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score")],
        (F.sum("score") + F.when(F.max("copied"), 0.0).otherwise(F.sum("words"))).alias("score"))
    return by_sentence.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in by_sentence.columns[2:]])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model that learns from six sevenths of them."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model, counts = train(docs.where(~held_out))
    return score_texts(docs, model, counts, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
