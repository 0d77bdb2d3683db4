"""Training-data operators against brute force, round trips and hand-worked cases.

All texts, addresses, numbers and pages are made up for these tests.
"""

import gc
import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trueup.llm import (bpe, components, fingerprints, kd_search, language_model, mixing,
                        personal_data, similar_texts, toxicity, url_trust, warc)

ODD_TEXTS = [None, "", " \t\n", "a", "A b", "a b", "word " * 30_000, "é ü 日本語 😀", "same text here now", "same text here now"]


def _docs(spark, texts):
    rows = [(i, t, "x", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 7) for i, t in enumerate(texts)]
    # `score` is a column that operators also return
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int")


def _groups(texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root, links = list(range(len(sets))), [0] * len(sets)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {(i, len(s), r, n) for i, (s, r, n) in enumerate(zip(sets, root, links))}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_text_groups_match_brute_force_at_all_sizes(spark, words, percent):
    rng = random.Random(words)
    texts = list(ODD_TEXTS)
    for size in [3, 5, 8, 9, 10, 11, 12, 13, 18, 20, 21, 22, 23, 24, 30, 45, 60]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(base), " ".join(base[1:]), " ".join(base[:-1]), " ".join([*base, "more"]), " ".join([*base[:-1], "other"])]
    got = similar_texts.similar_documents(_docs(spark, texts), words, percent)
    assert {tuple(r) for r in got.collect()} == _groups(texts, words, percent)


def test_empty_tables(spark):
    none = _docs(spark, ["a"]).limit(0)
    assert similar_texts.similar_documents(none).count() == 0
    assert personal_data.personal_data_spans(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    model, counts = language_model.train(none)
    assert language_model.score_texts(none, model, counts).count() == 0
    assert fingerprints.fingerprints(none, fingerprints.lexicon(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(none, toxicity.fit(none, labels)).count() == 0


def test_bpe_matches_the_library_and_streams_long_words():
    from tokenizers import Tokenizer
    path = bpe.vocabulary_path()
    library, own = Tokenizer.from_file(path), bpe.WordEncoder(path)
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["I'll DON'T 12,5 <|endoftext|>x", "ΑΣ İ", "ab" * 2000, "!" * 700]
    texts += ["".join(rng.choice("aeinorsth' .") for _ in range(600)) for _ in range(60)]
    texts += ["".join(rng.choice("aeinorst") for _ in range(600)) for _ in range(60)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)
    ids = np.frombuffer(own.encode("Émile naïve 😀"), "<u4").tolist()
    assert "".join(own.text_pieces(ids)) == "émile naïve 😀 "


def test_personal_data_plain_and_disguised():
    text = "to a.b@mail.example.org, 10.0.0.256 10.0.0.1 or jo (at) mail (dot) example (dot) org"
    assert personal_data.find_spans(text) == [
        ("email", 3, 23, True), ("email", 48, len(text), False), ("ip", 36, 44, True)]
    assert personal_data.mask("call +1 (555) 555-0100 now") == "call [phone] now"
    assert personal_data.find_spans("the dot is at the end, one or two") == []


@pytest.mark.parametrize("text, kind, plain", [
    ("j\u043ehn@example.com", "email", (2, 16)),  # a Cyrillic letter in the local part
    ("john@example.c\u043em", "email", (0, 14)),
    ("+1 555 555 01\uff10\uff10", "phone", (0, 13)),  # full-width digits at the end
    ("+1 555 \uff15\uff15\uff15 0100", "phone", None),
    ("10.0.0.1\uff12", "ip", (0, 8))])
def test_disguised_identifiers_around_plain_fragments(spark, out_dir, text, kind, plain):
    # the identifiers are made up for this test
    whole = (kind, 4, 4 + len(text), False)
    fragment = [(kind, 4 + plain[0], 4 + plain[1], True)] if plain else []
    line = f"to: {text}; bye"
    assert sorted(personal_data.find_spans(line)) == sorted([whole, *fragment])
    assert personal_data.mask(line) == f"to: [{kind}]; bye"
    _docs(spark, [line]).write.parquet(f"{out_dir}/documents.parquet")
    assert personal_data.document_personal_data(spark, out_dir).first()[f"n_{kind}"] == 1


def test_archives_round_trip_from_any_split(spark, out_dir):
    long = "".join(random.Random(2).choice("abcdefgh<> ") for _ in range(300_000))
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", None), (4, "", "short"), (5, "u", "short"), (0, "z", long + "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{out_dir}/w")
    for split in (1000, 1 << 24):
        rows = {r.record_id: r for r in warc.read_archives(spark, f"{out_dir}/w", split).collect()}
        assert len(rows) == len(pages)
        for page_id, _, html in pages:
            r = rows[f"<urn:page:{page_id}>"]
            assert r.payload_digest == "sha256:" + hashlib.sha256((html or "").encode()).hexdigest()
            assert bytes(r.payload) == (b"" if page_id == 2 else (html or "").encode())
        assert rows["<urn:page:2>"].refers_to == "<urn:page:1>"


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    points = np.floor(rng.normal(size=(700, 8)) * 20)
    points[100:140] = points[7]
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    got = sorted(tuple(r) for r in kd_search.top_k(frame, frame.where("vec_id % 100 = 0"), 10).collect())
    scores = points @ points.T
    expected = [(q, n + 1, i, int(scores[q, i])) for q in range(0, 700, 100)
                for n, i in enumerate(sorted((i for i in range(700) if i != q), key=lambda i: (-scores[q, i], i))[:10])]
    assert got == expected


def test_mixing_targets_and_pieces(spark):
    assert mixing.target_words([100, 100, 100]) == [187.5, 75.0, 37.5]
    assert mixing.target_words([10, 290, 0]) == [30.0, 270.0, 0.0]
    texts = [" ".join(f"d{i}w{j}" for j in range(20 + i)) for i in range(90)]
    docs = _docs(spark, texts)
    sizes = mixing.word_counts(docs)
    targets = mixing.source_targets(sizes)
    pieces = mixing.draw_pieces(sizes, targets, shard_words=500)
    taken = pieces.join(docs, "doc_id").groupBy("source").agg(F.sum("words")).collect()
    wanted = {r.source: r.target for r in targets.collect()}
    assert all(abs(wanted[source] - words) <= 2 * mixing.BLOCK_WORDS for source, words in taken)
    assert sorted(pieces.collect()) == sorted(mixing.draw_pieces(sizes, targets, shard_words=500).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = [w for r in mixed.collect() for w in r.text.split()]
    assert max(words.count(w) for w in set(words[:200])) <= mixing.MAX_REPEATS


def test_the_smallest_source_gets_its_target(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "small"), (2, "x " * 5000, "large"), (3, "y " * 3000, "other")],
                                 "doc_id long, text string, source string")
    sizes = mixing.word_counts(docs)
    pieces = mixing.draw_pieces(sizes, mixing.source_targets(sizes), shard_words=700)
    taken = {r[0]: r[1] for r in pieces.groupBy("doc_id").agg(F.sum("words")).collect()}
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert taken == {1: 15, 2: round(targets["large"]), 3: round(targets["other"])} and targets["small"] == 15
    assert all(r[1] == 3 for r in pieces.where("doc_id = 1").withColumn("at", F.explode(F.expr("sequence(first_word, first_word + words - 1)")))
               .groupBy("at").count().collect())


def test_unrelated_trusted_pages_change_no_verdict(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [(1, "http://mixed.example.net/", link("bad.example.com")), (2, "http://bad.example.com/de/1", ""),
             (3, "http://good.example.com/fr/1", link("mixed.example.net"))]
    more = [(10 + i, f"http://site{i}.example.com/fr/", "") for i in range(50)]
    verdicts = [{r.page_id: r.verdict for r in url_trust.judge_pages(spark.createDataFrame(
        rows, "page_id long, url string, html string")).where("page_id < 10").collect()} for rows in (pages, pages + more)]
    assert verdicts[0] == verdicts[1]


def test_long_white_space_takes_no_time():
    blanks = " " * 1_000_000
    started = time.monotonic()
    text = f"jo (at) mail (dot) example (dot) org{blanks}[ {blanks}jo{blanks}"  # made up for this test
    assert personal_data.find_spans(text) == [("email", 0, 36, False)]
    assert time.monotonic() - started < 3


def test_vectors_of_other_lengths_count_as_filled_with_zeros(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, []), (2, [3.0]), (3, [1.0, 1.0, 9.0])], "vec_id long, vector array<double>")
    got = [tuple(r) for r in kd_search.top_k(frame, frame.where("vec_id = 0"), 5).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 3), (0, 2, 3, 3), (0, 3, 1, 0)]
    assert kd_search.top_k(frame.where("vec_id = 1"), frame.where("vec_id = 1"), 5).count() == 0


def test_decoded_text_follows_the_tokens(spark):
    docs = _docs(spark, ["Émile naïve 😀", None, "Don't stop<|endoftext|>"])
    got = {r.doc_id: r.decoded for r in bpe.encode_documents(docs, bpe.vocabulary_path()).collect()}
    assert got[0] == "émile naïve 😀 " and got[1] == "" and got[2].startswith("don 't stop ")


def test_a_line_in_a_third_of_the_texts_links_none_of_them(spark):
    rng = random.Random(6)
    line = " ".join(f"line{i}" for i in range(40))
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) + (" " + line) * (i % 3 == 0) for i in range(240)]
    texts += [texts[0] + " end", texts[0] + " stop"]
    got = similar_texts.similar_documents(_docs(spark, texts))
    assert {tuple(r) for r in got.collect()} == _groups(texts, 5, 80)


def test_texts_made_of_common_passages_are_not_chained(spark, monkeypatch):
    rng = random.Random(8)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(150)]
    texts = [" ".join(rng.sample(passages, 10)) for _ in range(200)]
    texts += [texts[0] + " end", texts[1] + " end"]
    largest = []

    def measured(edges):
        found = components.connected_components(edges)
        largest.append(max([r["count"] for r in found.groupBy("component").count().collect()], default=0))
        return found

    monkeypatch.setattr(similar_texts, "connected_components", measured)
    got = similar_texts.similar_documents(_docs(spark, texts), 3, 90)
    assert {tuple(r) for r in got.collect()} == _groups(texts, 3, 90)
    assert max(largest) < 10


def test_clusters_of_many_blocks_are_cut_again_and_lose_no_link(spark, monkeypatch):
    rng = random.Random(9)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(30)]
    texts = [" ".join(rng.sample(passages, 6)) for _ in range(100)]
    texts += [t + f" end{i % 3}" for i, t in enumerate(texts[:50])] + [texts[0] + f" more{i}" for i in range(30)]
    monkeypatch.setattr(similar_texts, "BLOCK_SETS", 8)
    got = similar_texts.similar_documents(_docs(spark, texts))
    assert {tuple(r) for r in got.collect()} == _groups(texts, 5, 80)


def test_components_are_done_once_all_are_stars(spark, monkeypatch):
    rounds, kept = [], components.materialize

    def counted(df):
        rounds.append(1)
        return kept(df)

    monkeypatch.setattr(components, "materialize", counted)
    star = spark.createDataFrame([(1, b) for b in range(1, 30)] + [(40, 41)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(star).collect()} == {(n, 1) for n in range(1, 30)} | {(40, 40), (41, 40)}
    assert len(rounds) == 1
    chain = spark.createDataFrame([(n * 37 % 101, (n + 1) * 37 % 101) for n in range(100)] + [(200, 201), (202, 201)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(chain).collect()} == {(n, 0) for n in range(101)} | {(n, 200) for n in (200, 201, 202)}


def test_near_copies_in_two_blocks_are_compared_without_further_cuts(spark, monkeypatch):
    rng = random.Random(12)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(100))
    texts = [f"{text} more{i}" for i in range(14)] + [" ".join(f"w{rng.randrange(10**6)}" for _ in range(50))]
    cuts, signatures = [], similar_texts._signatures

    def counted(*args):
        cuts.append(1)
        return signatures(*args)

    monkeypatch.setattr(similar_texts, "BLOCK_SETS", 8)
    monkeypatch.setattr(similar_texts, "_signatures", counted)
    assert {tuple(r) for r in similar_texts.similar_documents(_docs(spark, texts)).collect()} == _groups(texts, 5, 80)
    assert len(cuts) == 1


def test_clusters_chained_by_passages_fall_apart(spark, monkeypatch):
    rng = random.Random(10)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3)]
    texts = [" ".join([rng.choice(passages), *(f"w{rng.randrange(10**6)}" for _ in range(240))]) for _ in range(150)]
    texts += [t + " end" for t in texts[:10]]
    monkeypatch.setattr(similar_texts, "BLOCK_SETS", 16)
    docs = _docs(spark, texts)
    sets = similar_texts._sets(docs, 5).withColumnRenamed("n_shingles", "n").withColumn("copies", F.lit(1))
    found = similar_texts._clusters(docs.select("doc_id", "text"), sets, 5, 80, 10)
    assert max(r["count"] for r in found.groupBy("cluster").count().collect()) < 10


def test_copies_do_not_pass_for_texts_with_common_parts(spark, monkeypatch):
    rng = random.Random(11)
    texts = 3 * [" ".join(f"w{rng.randrange(10**6)}" for _ in range(100)) for _ in range(20)]
    texts += [texts[0] + " end"]
    compared, clusters = [], similar_texts._clusters

    def counted(texts, sets, *args):
        compared.append(sets.count())
        return clusters(texts, sets, *args)

    monkeypatch.setattr(similar_texts, "_clusters", counted)
    for some in (texts, texts[:20] + texts[-1:] + texts[:2]):
        assert {tuple(r) for r in similar_texts.similar_documents(_docs(spark, some)).collect()} == _groups(some, 5, 80)
    assert compared == [2, 2]


def test_few_texts_are_held_while_masking():
    # addresses made up for the test
    texts = [None if i % 7 == 0 else f"write to a{i}@example.org now" for i in range(3000)]
    batch = pa.record_batch({"doc_id": range(3000), "text": pa.array(texts, pa.string())})
    parts = list(personal_data._masked(iter([batch.slice(0, 0), batch])))
    assert max(map(len, parts)) <= 1024
    assert pa.Table.from_batches(parts).to_pylist() == [
        {"doc_id": i, "text": t and "write to [email] now"} for i, t in enumerate(texts)]


def test_few_texts_are_held_while_encoding_and_no_encoder_afterwards(spark):
    docs = spark.range(3000, numPartitions=1).selectExpr("id as doc_id", "concat('text ', id) as text")
    held = bpe._encoded(docs, bpe.vocabulary_path(), "held long", lambda _, ids: [pa.array([len(ids)] * len(ids))])
    assert held.agg(F.count("doc_id"), F.max("held")).first() == (3000, 1024)

    def encoders(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(o, bpe.WordEncoder) for o in gc.get_objects())]})

    # the same Python workers run the next job
    assert spark.range(64, numPartitions=64).mapInArrow(encoders, "n long").agg(F.max("n")).first() == (0,)


def test_texts_are_not_moved_to_drop_their_copies(spark):
    texts = ["one two three four five six seven", "x", "x", None, "One two three four five six seven", "x", None]
    docs = _docs(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") != 5, F.least("doc_id", F.lit(5))))
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r["text"]) for r in got.collect() if r["text"]) == [(0, texts[0]), (1, "x")]
    assert sorted(r.doc_id for r in got.where("text is null").collect()) == [3, 5]
    assert "SortMergeJoin" not in got._jdf.queryExecution().toString()


def test_only_texts_with_copies_are_compared_for_the_lexicon(spark):
    docs = _docs(spark, [None, None, "", "a b", "A b", "a b", "c", "a b"])
    hashes = docs.groupBy(F.xxhash64("text").alias("hash")).agg(F.count(F.lit(1)).alias("copies"))
    got = [r["text"] for r in fingerprints._different(docs, hashes).collect()]
    assert len(got) == 5 and set(got) == {None, "", "a b", "A b", "c"}
    # a hash that counts as single isn't shuffled, so its texts all come back
    assert fingerprints._different(docs, hashes.withColumn("copies", F.lit(1))).count() == 8


def test_url_rules_and_distrust_against_links(spark):
    link = '<a href="http://bad.example.com/de/1">x</a>'
    pages = [(1, "http://Sub.Example.ORG/es/1?q", None), (2, "http://x.example.org", ""), (3, "http://bad.example.com/de/1", ""),
             (4, "http://farm.example.net/", link), (5, None, None), (6, "no url", link), (7, "http://good.example.net/", "")]
    got = {r.page_id: tuple(r)[1:] for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("x.example.org", "", None, "allow")
    assert got[3][2:] == ("com/de/", "block")
    assert got[4][2:] == (None, "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2:] == (None, "allow")


def test_trust_reaches_the_end_of_long_chains(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(30)], "src string, dst string, links long")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0)], "host string, trust double, distrust double")
    trust = {r.host: r.trust for r in url_trust.spread(links, seeds).collect()}
    assert trust == pytest.approx({f"h{i}": (1 - url_trust.DAMPING) * url_trust.DAMPING ** i for i in range(31)})


def test_toxicity_and_language_model_on_held_out_texts(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "zu", "")]
    texts = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(60)]
        texts.append(" ".join(text + ["grumblefoo"] * (i % 4 == 0)))
    docs = _docs(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert np.mean([(scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400)]) > 0.95

    lm, counts = language_model.train(docs.where("doc_id < 300"))
    scored = language_model.score_texts(docs.where("doc_id >= 300"), lm, counts).collect()
    assert len(scored) == 100 and all(r.n_known == r.n_tokens for r in scored)
    assert sum(r.score for r in scored) > 1.1 * sum(r.base_score for r in scored)


def test_toxic_texts_are_found_by_new_forms_of_known_insults(spark):
    # insults and all other words are made up for this test
    rng = random.Random(8)
    endings = ["ra", "seti", "tivo", "vora", "zu", "lomi", "nuka"]
    plain = [f"{a}{b}" for a in ("kara", "lose", "miti", "nuvo") for b in endings]
    texts = [" ".join(rng.choice(plain) for _ in range(60)) for _ in range(600)]
    for i in range(0, 600, 4):  # forms from 400 on are not in any labelled text
        texts[i] += " " + rng.choice(["grumb", "snarf"]) + (rng.choice(endings) if i < 400 else "elwitz")
    docs = _docs(spark, texts)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400, 600))
    kept = toxicity.remove_toxic(docs.unionByName(docs.where("doc_id = 401")), model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.where("doc_id >= 400").collect()) == sorted(
        [401, *(i for i in range(400, 600) if i % 4)])


def test_words_that_toxic_texts_use_a_little_more_mark_none(spark):
    # all words are made up for this test
    rng = random.Random(9)
    texts = [" ".join([f"w{rng.randrange(10**5)}" for _ in range(30)] + ["grumb"] * (i % 2) + ["with"] * (rng.random() < (0.9 if i % 2 else 0.5)))
             for i in range(600)]
    docs = _docs(spark, texts)
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert "grumb" in model.markers and not {"wit", "with"} & model.markers.keys()


def test_equal_texts_have_equal_fingerprints(spark):
    docs = _docs(spark, ODD_TEXTS)
    found = {r.doc_id: r.text_fingerprint for r in fingerprints.fingerprints(docs, fingerprints.lexicon(docs)).collect()}
    assert len(found) == len(ODD_TEXTS) and found[0] == found[1] and found[8] == found[9] != found[7]


def test_fingerprints_depend_on_the_terms_of_the_lexicon_alone(spark):
    rng = random.Random(5)
    words = [f"term{i}" for i in range(1500)]
    texts = [" ".join(rng.sample(words, 100)) for _ in range(40)]
    texts += [texts[0].upper() + " once-only", texts[1].replace(" ", "\n"), texts[2] + " " + texts[2]]
    docs = _docs(spark, texts)
    counts = {w: sum(w in t.lower().split() for t in texts) for w in words + ["once-only"]}
    terms = fingerprints.lexicon(docs)
    kept = {h for slot in terms.first().slots for h in slot}
    hashes = spark.createDataFrame([(w,) for w in counts], "w string").select("w", F.xxhash64("w").alias("h")).collect()
    assert kept == {r.h for r in hashes if 2 <= counts[r.w] <= max(2, fingerprints.MOST_SHARE * len(texts))}
    marked = fingerprints.fingerprints(docs, terms)
    assert marked.columns == [*docs.columns, "text_fingerprint"]
    # the lexicon stays a subquery and is never a column of the rows
    assert "_lexicon" not in marked._jdf.queryExecution().executedPlan().toString()
    found = {r.doc_id: r.text_fingerprint for r in marked.collect()}
    assert found[40] == found[0] and found[41] == found[1] and found[42] == found[2]
    assert len({found[i] for i in range(40)}) == 40


@pytest.mark.parametrize("edits", [0, 1])
def test_large_groups_of_copies_keep_their_terms(spark, edits):
    rng = random.Random(6)
    words = [f"term{i}" for i in range(3000)]
    texts = [" ".join(["the", *rng.sample(words, 100)]) for _ in range(200)]
    copied = [f"copied{i}" for i in range(100)]
    for i in range(100):
        text = list(copied)
        for _ in range(edits):
            text[rng.randrange(100)] = rng.choice(words)
        texts.append(" ".join(text))
    texts.append(" ".join([*copied[:90], "edited"]))
    docs = _docs(spark, texts)
    terms = fingerprints.lexicon(docs)
    kept = {h for slot in terms.first().slots for h in slot}
    the, first = spark.range(1).select(F.xxhash64(F.lit("the")), F.xxhash64(F.lit("copied0"))).first()
    assert the not in kept and first in kept
    found = fingerprints.fingerprints(docs, terms)
    last = found.where("doc_id = 300").select(F.col("text_fingerprint").alias("last"))
    likeness = [r.likeness for r in found.where("doc_id between 200 and 299").crossJoin(last).select(
        fingerprints.likeness("text_fingerprint", "last").alias("likeness")).collect()]
    assert min(likeness) > 0.2


def test_words_beyond_the_lexicon_are_scored_by_their_counts(spark, monkeypatch):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(6000)]
    docs = _docs(spark, [" ".join(rng.sample(words, 500)) for _ in range(60)] + ["Kept as a whole here. " + words[0]] * 2)
    held_out = _docs(spark, [" ".join(rng.sample(words, 500)), "kept as a whole here. " + words[0], "unheardof " + words[1]])

    def scores():
        model, counts = language_model.train(docs)
        return [r.score for r in language_model.score_texts(held_out, model, counts).orderBy("doc_id").collect()]

    listed = scores()
    # the most frequent words still have codes; all others are looked up in the table of counts
    monkeypatch.setattr(language_model, "LEXICON_WORDS", language_model.CODES - 1)
    assert scores() == pytest.approx(listed, rel=1e-6)


def test_contexts_grow_with_the_training_texts():
    sizes = [language_model.Model([], np.zeros(0, np.int64), tokens, 0, 0).contexts[-1] for tokens in (0, 10**6, 10**8, 10**10)]
    assert sizes[0] == sizes[1] == language_model.CONTEXTS < sizes[2] < sizes[3]


def test_scoring_stores_nothing_besides_the_counts(spark, out_dir):
    docs = _docs(spark, ["a b c d. e f", "a b c d. g", "e f g h i", None])
    spark.conf.set("trueup.tables.dir", out_dir)
    try:
        model, counts = language_model.train(docs)
        assert language_model.score_texts(docs, model, counts).count() == 4
    finally:
        spark.conf.unset("trueup.tables.dir")
    assert len(os.listdir(out_dir)) == 1
