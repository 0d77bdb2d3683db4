"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text more?

One dictionary is built from what labelled toxic texts have and ordinary ones lack, the other the
other way round. Each window of a text is compressed with both, and the difference in length is
what the toxic dictionary saves. Insults come in many forms, so dictionaries hold beginnings of
words, of any length up to the whole word: those whose share in the two classes differs most. A
word is compressed as the code of its most telling beginning, so that a window gets shorter by
whole words and not by stray letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.shingles import mix, shingle_sets
from trueup.llm.tables import load
from trueup.operators.lineage import materialize

#: Labelled texts of either class that the classifier is fitted on at most.
SAMPLE_PER_CLASS = 4000

WINDOW_WORDS = 32
LEAST_LETTERS = 3
CODE_BYTES = 12
#: Least log-likelihood ratio for a beginning to mark a class; by chance one in 100,000 reaches it.
MARKER_EVIDENCE = 20.0
#: How many times as often a marker occurs in its class at least; more texts make any difference certain, but not large.
MARKER_RATIO = 10.0
#: A text counts as toxic from this probability on.
THRESHOLD = 0.3

#: Starts every window and ends both dictionaries: zstandard keeps a block as it is unless it gets
#: several bytes shorter, so without this a single match would not show.
_START = hashlib.shake_256(b"window").digest(4 * CODE_BYTES)
_REMEMBERED_WORDS = 100_000
_SKETCHES = 4


def beginnings(word: str) -> list[str]:
    """All beginnings of a word without its punctuation, from LEAST_LETTERS letters on."""
    word = word.strip(".,;:!?()[]\"'%&$|*#")
    return [word[:n] for n in range(min(LEAST_LETTERS, len(word)), len(word) + 1)] if word else []


def _code(of: str) -> bytes:
    return hashlib.blake2b(of.encode(), digest_size=CODE_BYTES).digest()


@dataclass(frozen=True)
class ToxicityModel:
    """Beginnings of words with their evidence (above 0 for toxic texts), and the calibration."""

    markers: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = ()

    def probability(self, features: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.zeros(len(features))
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30)))


class Savings:
    """What the toxic dictionary of a model saves over the ordinary one."""

    def __init__(self, model: ToxicityModel):
        self.markers, self.codes = model.markers, {}
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_FAST, min_match=7, window_log=17, hash_log=16, write_content_size=0)
        # the strongest come last, where zstandard finds them soonest; both dictionaries are equally long
        ordered = sorted(model.markers, key=lambda m: (abs(model.markers[m]), m))
        size = CODE_BYTES * (len(ordered) + 1)
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(
                b"".join(_code(m) for m in ordered if sign * model.markers[m] > 0).rjust(size, b"\0") + _START,
                dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for sign in (1, -1))

    def _spell(self, word: str) -> bytes:
        if len(self.codes) >= _REMEMBERED_WORDS:
            self.codes.clear()
        telling = max((b for b in beginnings(word) if b in self.markers), key=lambda b: abs(self.markers[b]), default=word)
        code = self.codes[word] = _code(telling)
        return code

    def features(self, text: str) -> list[float]:
        """Constant 1 and the bytes saved: mean, largest, and sum (logarithm) over all windows."""
        known = self.codes.get
        codes = [known(w) or self._spell(w) for w in text.lower().split()]
        windows = [_START + b"".join(codes[i:i + WINDOW_WORDS]) for i in range(0, len(codes), WINDOW_WORDS)] or [_START]
        saved = np.array([len(self.ordinary.compress(w)) - len(self.toxic.compress(w)) for w in windows])
        return [1.0, saved.mean(), saved.max(), float(np.log1p(np.maximum(saved, 0).sum()))]


def _calibrate(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps."""
    w, ridge = np.zeros(features.shape[1]), np.diag([1e-6] + [0.1] * (features.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weights * (labels - p)) - ridge @ w
        hessian = (features * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def _evidence() -> str:
    """Signed log-likelihood ratio of a word's share in toxic (t of nt) and ordinary (o of n_o) texts."""
    both = "(t + o) / (nt + n_o)"
    terms = [("t", f"nt * {both}"), ("nt - t", f"nt * (1 - {both})"),
             ("o", f"n_o * {both}"), ("n_o - o", f"n_o * (1 - {both})")]
    total = " + ".join(f"if({x} > 0, 2 * ({x}) * ln(({x}) / ({e})), 0)" for x, e in terms)
    return f"if(t / nt > o / n_o, 1, -1) * ({total})"


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """`sample` (id, text, toxic) without texts that share a least shingle with an earlier one.

    Near copies would otherwise make every word of theirs look telling. A few numbers for each text
    of the bounded sample are compared on the driver.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = [np.uint64(k * 0x9E3779B97F4A7C15 % 2**64) for k in range(_SKETCHES)]
        for batch in batches:
            least = [[int(mix(s ^ t).min().view(np.int64)) for t in turns] if len(s) else [] for _, s in shingle_sets(batch[1], 3)]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(least, pa.list_(pa.int64()))], ["id", "least"])

    seen, dropped = set(), []
    for r in sorted(sample.select("id", "text").mapInArrow(sketch, "id long, least array<long>").collect()):
        found = set(enumerate(r.least))
        if seen & found:
            dropped.append(r.id)
        seen |= found
    return sample.where(~F.array_contains(F.lit(dropped).cast("array<long>"), F.col("id")))


def fit(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit dictionaries and calibration on at most `sample_per_class` labelled texts of either class.

    docs: doc_id, text; labels: doc_id, toxic (0 or 1; other values are left out). The sample is
    chosen by a hash of doc_id, and repeated texts and near copies count once. Without labelled
    texts of both classes, the model gives every text the probability 0.
    """
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
              for c in (0, 1)]
    # bounded by twice the sample size
    sample = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .withColumn("id", F.xxhash64("text")).groupBy("id").agg(F.min("text").alias("text"), F.max("toxic").cast("int").alias("toxic")))
    sample = materialize(_without_near_copies(sample))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()

    def found_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch[0], batch[1], strict=True):
                found = sorted({b for w in set(text.as_py().lower().split()) for b in beginnings(w)})
                yield pa.RecordBatch.from_pydict({"marker": pa.array(found, pa.string()), "toxic": pa.array([toxic.as_py()] * len(found), pa.int32())})

    telling = (sample.select("text", "toxic").mapInArrow(found_beginnings, "marker string, toxic int")
               .groupBy("marker").agg(F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("o"))
               .where("t + o >= 3").withColumns({"nt": F.lit(float(sizes[1])), "n_o": F.lit(float(sizes[0]))})
               .select("marker", F.expr(_evidence()).alias("evidence"), F.expr("ln((t + 0.5) / nt) - ln((o + 0.5) / n_o)").alias("ratio"))
               .where((F.abs("evidence") >= MARKER_EVIDENCE) & (F.abs("ratio") >= float(np.log(MARKER_RATIO)))))
    # as many as the bounded sample supports
    model = ToxicityModel({r.marker: r.evidence for r in telling.collect()})

    rows = np.array([(*r.features, r.toxic) for r in _with_features(sample, model, "toxic").collect()])
    found = rows[:, -1]
    # at the threshold, a text is as likely to come from the one class as from the other
    weights = len(rows) * np.where(found == 1, THRESHOLD / sizes[1], (1 - THRESHOLD) / sizes[0])
    return ToxicityModel(model.markers, _calibrate(rows[:, :-1], found, weights))


def _with_features(docs: DataFrame, model: ToxicityModel, key: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model)
        for batch in batches:
            features = [savings.features(t.as_py() or "") for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(features, pa.list_(pa.float64()))], [key, "features"])

    kept = docs.select(key, "text")
    return kept.mapInArrow(scan, f"{key} {kept.schema[key].dataType.simpleString()}, features array<double>")


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and `score`, the probability that the whole text is toxic.

    Null and empty texts are scored as texts without any word. Repeated rows give repeated rows;
    other columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array(batch[1].to_pylist(), float).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(model.probability(features))], ["doc_id", "score"])

    scored = _with_features(docs, model, "doc_id")
    return scored.mapInArrow(score, f"doc_id {scored.schema['doc_id'].dataType.simpleString()}, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` whose text is toxic with a probability below `threshold`, unchanged.

    Null and empty texts are judged as texts without any word; each repeated row is judged by itself.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            features = np.array([savings.features(t.as_py() or "") for t in texts], float).reshape(len(batch), -1)
            yield batch.filter(pa.array(model.probability(features) < threshold))

    return docs.mapInArrow(scan, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of one held-out quarter."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, load(spark, tables_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
