"""I-Match document fingerprints from terms of middling frequency.

Only terms whose inverse document frequency lies in a band are kept: very common ones say
little, very rare ones are often slips. The distinct terms are sorted and hashed, once for each
of several random subsets of that lexicon, so that a changed term spoils only the subsets that
hold it. Subsets of three sizes serve short, middling and long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.operators.joins import sized_broadcast
from trueup.operators.lineage import materialize

#: Share of all different texts that a kept term appears in, at least and at most. The least share bounds the
#: lexicon: it has no more terms than an average text has distinct ones, divided by that share.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.1
#: Random subsets of each size; a term is in one of them with probability 1/8, 1/64 and 1/512.
SUBSETS = 16
_LEVELS = 3
_HEX = 6
#: The lexicon is a table of this many slots; the highest bits of a term's hash name its slot.
_SLOT_BITS = 16
#: Words behind a term that tell whether it stands in a copied passage.
_PASSAGE = 4


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")


def _terms(text: str) -> Column:
    """64-bit hashes of the distinct lower-cased words of a text."""
    return F.array_distinct(F.transform(_words(text), lambda word: F.xxhash64(word)))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - _SLOT_BITS).cast("int")


def _copied(texts: DataFrame, common: DataFrame, most: float) -> DataFrame:
    """Those of the `common` terms (term, texts) that are common only because near copies repeat them.

    A term of the language stands before other words in each text; in near copies, the same words
    follow it. So the different passages behind a term tell in how many independent texts it is.
    """
    words = texts.select(F.transform(_words("text"), lambda word: F.xxhash64(word)).alias("words"))
    behind = ", ".join(f"get(words, i + {n})" for n in range(1, _PASSAGE + 1))
    places = words.select(F.explode(F.expr(
        f"transform(words, (w, i) -> struct(w as term, xxhash64({behind}) as passage))")).alias("place"))
    return (places.select("place.*").join(F.broadcast(common), "term")
            .groupBy("term").agg(F.approx_count_distinct("passage", 0.02).alias("passages"), F.first("texts").alias("texts"))
            .where((F.col("passages") <= most) & (2 * F.col("passages") < F.col("texts"))).select("term"))


def _different(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Each different text once. hashes: `hash` and `copies` of all texts; only texts with copies are shuffled to be compared."""
    hashed = texts.select("text", F.xxhash64("text").alias("hash"))
    repeated = sized_broadcast(hashes.where("copies > 1").select("hash"))
    return (hashed.join(repeated, "hash", "left_anti").select("text")
            .unionByName(hashed.join(repeated, "hash", "left_semi").select("text").distinct()))


def lexicon(texts: DataFrame) -> DataFrame:
    """The terms in the frequency band of `texts` (text), as one row: `slots`, an array of arrays of hashes.

    Equal texts count once, and near copies do not make a term too common, so that large groups of
    copies keep their terms. In small collections a term must appear in two different texts at least.
    """
    hashes = materialize(texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.count(F.lit(1)).alias("copies")))
    total = hashes.count()
    most = max(2, MOST_SHARE * total)
    terms = materialize(
        _different(texts, hashes).select(F.explode(_terms("text")).alias("term")).where(F.col("term") != F.xxhash64(F.lit("")))
        .groupBy("term").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= max(2, LEAST_SHARE * total)))
    common = terms.where(F.col("texts") > most)
    terms = terms.where(F.col("texts") <= most).select("term").unionByName(_copied(texts, common, most))
    slots = terms.groupBy(_slot(F.col("term")).alias("slot")).agg(F.collect_list("term").alias("terms"))
    every_slot = texts.sparkSession.range(1 << _SLOT_BITS).select(F.col("id").cast("int").alias("slot"))
    slots = every_slot.join(slots, "slot", "left").select(
        "slot", F.coalesce("terms", F.array().cast("array<bigint>")).alias("terms"))
    return materialize(slots.agg(F.sort_array(F.collect_list(F.struct("slot", "terms")))["terms"].alias("slots")))


def fingerprints(texts: DataFrame, terms: DataFrame, columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """`texts` and, for each of its text `columns`, `<column>_fingerprint`.

    terms: as from lexicon. Null counts as the empty text. Equal texts have equal fingerprints; a
    text without any term of the lexicon is fingerprinted as a whole. Rows stay where they are:
    the lexicon is bounded (see LEAST_SHARE) and comes to them as a scalar subquery.
    """
    for column in columns:
        # Each of these steps uses the lexicon's column once, so that the optimizer puts the subquery
        # in its place and no row carries a copy.
        found = texts.withColumns({"_terms": _terms(column), "_lexicon": terms.scalar()}).withColumn(
            "_terms", F.sort_array(F.filter("_terms", lambda t: F.array_contains(F.get("_lexicon", _slot(t)), t)))).drop("_lexicon")
        # Bits of a term's hash say which subsets it is in: two name a quarter of the lexicon, and a further one halves
        # that for each of the quarter's four subsets. Each later level keeps an eighth of the terms by bits of its own.
        found = found.withColumn("_quarters", F.array(*[F.expr(f"filter(_terms, t -> (t & 3L) = {q}L)") for q in range(4)]))
        found = found.withColumn("_level0", F.array(*[
            F.expr(f"filter(_quarters[{i // 4}], t -> (t & {4 << i % 4}L) = 0)") for i in range(SUBSETS)]))
        for n in range(1, _LEVELS):
            found = found.withColumn(f"_level{n}", F.array(*[
                F.expr(f"filter(_level{n - 1}[{i}], t -> (t & {7 << 12 * n - 6 + 3 * (i % 4)}L) = 0)") for i in range(SUBSETS)]))
        found = found.withColumn("_marks", F.expr(" || ".join(
            f"array_join(transform(_level{n}, terms -> if(size(terms) = 0, repeat('-', {_HEX}), "
            f"right(hex(xxhash64(terms)), {_HEX}))), '')" for n in range(_LEVELS))))
        whole = F.hex(F.xxhash64(F.coalesce(column, F.lit(""))))
        texts = found.withColumn(f"{column}_fingerprint", F.when(F.regexp_like("_marks", F.lit("[^-]")), F.col("_marks")).otherwise(whole)
                                 ).drop("_terms", "_quarters", "_marks", *[f"_level{n}" for n in range(_LEVELS)])
    return texts


def likeness(a: str, b: str) -> Column:
    """0 to 1: how many subsets two fingerprints share, at the subset size that shows most.

    Subsets that are empty in both texts don't count; a size where few are filled counts less.
    """
    width = SUBSETS * _HEX
    total = width * _LEVELS
    shares = []
    for n in range(_LEVELS):
        parts = (f"transform(sequence(0, {SUBSETS - 1}), i -> struct(substr({a}, {n * width} + i * {_HEX} + 1, {_HEX}) as x, "
                 f"substr({b}, {n * width} + i * {_HEX} + 1, {_HEX}) as y))")
        empty = "-" * _HEX
        shares.append(f"aggregate({parts}, struct(0 as same, 0 as filled), (s, p) -> struct("
                      f"s.same + if(p.x = p.y and p.x <> '{empty}', 1, 0) as same, "
                      f"s.filled + if(p.x = '{empty}' and p.y = '{empty}', 0, 1) as filled), "
                      f"s -> s.same / greatest(s.filled, {SUBSETS // 3}))")
    return F.expr(f"if({a} = {b}, 1.0D, if(length({a}) <> {total} or length({b}) <> {total}, 0.0D, greatest({', '.join(shares)})))")
