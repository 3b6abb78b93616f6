"""Operators on text collections against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from chirpflow.llm import exact_dedup, html_text, jobs, mixing, nearest, personal_data, pieces, repeats, sharding, simhash_dedup, toxicity

LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(400))
TEXTS = [None, "", " \n", "a b", "ab", "A  b ", LONG, LONG, LONG + " tail", "x" + LONG[:900], "je suis ▁ 😀\n\tñ", "ha " * 300, "\0\x7f"]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that the operators use themselves, and one row is repeated.
    rows = [(i, t, None if i % 3 else f"s{i % 2}", "x", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, source string, fingerprint string, size double").repartition(3)


def test_exact_duplicates(docs):
    out = exact_dedup.exact_duplicates(docs).collect()
    groups: dict = {}
    for i, text in [*enumerate(TEXTS), (6, TEXTS[6])]:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert len(out) == len(TEXTS) + 1
    assert all((r.keep_id, r.group_size) == expected[r.doc_id] for r in out)
    assert sum(r.kept for r in out) == len(groups)


def test_fingerprints_combine():
    left, right = b"abc" * 9000, b"xyz" * 5000
    assert exact_dedup.combine(exact_dedup.fingerprint(left), exact_dedup.fingerprint(right), len(right)) == exact_dedup.fingerprint(left + right)


def test_near_duplicates(docs):
    out = simhash_dedup.near_duplicates(docs).collect()
    prints = {i: simhash_dedup.simhash((t or "").encode()) for i, t in enumerate(TEXTS)}
    low = dict(zip(prints, prints))
    for _ in prints:
        low = {i: min(low[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in out} == {(i, f"{p:016x}", low[i]) for i, p in prints.items()}


def test_repeated_passages(docs):
    texts = [(t or "").encode() for t in TEXTS] + [LONG.encode()]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    for row in repeats.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        cut = {j for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in cut)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(cut), sum(i - 1 not in cut for i in cut))


def test_runs_merge_in_order():
    rng = np.random.default_rng(1)
    runs = [sorted(bytes(rng.integers(97, 99, rng.integers(0, 9)).tolist()) for _ in range(n)) for n in (0, 1, 7, 30, 30)]
    coded = [iter([(repeats.shared_prefix(a, b), b) for a, b in zip([b"", *run], run)]) for run in runs]
    merged = list(repeats.merge_runs(coded))
    assert [s for _, s in merged] == sorted(s for run in runs for s in run)
    assert all(n == repeats.shared_prefix(a, b) for (_, a), (n, b) in zip(merged, merged[1:]))


def test_pieces_round_trip(docs):
    vocabulary = pieces.read_vocabulary()
    encoded = pieces.encode_pieces(docs, vocabulary, n=3)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    table = pieces.piece_bytes(vocabulary)
    for row in encoded.where("doc_id in (4, 10)").collect():
        for other in row.others:
            ids = list(row.ids)
            for change in reversed(other.changes):
                ids[change.at:change.at + change.n] = change.ids
            assert b"".join(table[i] for i in ids).decode().removeprefix(" ") == TEXTS[row.doc_id] and ids != row.ids and other.score <= row.score


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.normal(size=5)]) for i in range(300)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 5)]
    vectors += [(i, vectors[0][1]) for i in range(303, 340)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    out = nearest.nearest_vectors(df, F.col("vec_id") % 50 == 0, k=4, pivots=7).collect()
    whole = {i: np.floor(1024 * np.array(v)) for i, v in vectors if i not in (300, 301, 302)}
    expected = {(q, n, i, -s) for q in range(0, 300, 50)
                for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4], 1)}
    assert {tuple(r) for r in out} == expected


def test_sources_stay_within_one_block():
    shares = mixing.whole_shares({"a": 5, "b": 3, "c": 1.7}, 100)
    slots = mixing.period_slots(shares)
    assert sorted(s for own in slots.values() for s in own) == list(range(100))
    for name, own in slots.items():
        assert all(abs(sum(s < t for s in own) - t * shares[name] / 100) < 1 for t in range(101))


def test_every_row_is_mixed_once(docs):
    out = mixing.mix_sources(docs, {"s0": 2, "s1": 1}, block=2).collect()
    assert sorted(r.doc.doc_id for r in out) == sorted([*range(len(TEXTS)), 6])


def test_nearest_vectors_of_repeated_ids(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=4)]) for i in [*range(200), *[0] * 3, *range(50, 90)]]
    vectors += [vectors[0]] * 9 + [vectors[50]] * 5 + [vectors[7]] * 6
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    best: dict = {}
    for q, v in vectors:
        for i, w in vectors if q % 50 == 0 else ():
            if i != q:
                score = int(np.floor(1024 * np.array(v)) @ np.floor(1024 * np.array(w)))
                best.setdefault(q, {})[i] = max(score, best.get(q, {}).get(i, score))
    expected = {(q, n, i, s) for q, found in best.items() for n, (i, s) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
    out = nearest.nearest_vectors(df, F.col("vec_id") % 50 == 0, k=4, pivots=7).collect()
    assert len(out) == len(expected) and {tuple(r) for r in out} == expected


def test_many_sources_keep_their_weights(spark):
    # A third of the rows has no source, 600 sources share the rest.
    rows = spark.range(36_000).selectExpr("id as doc_id", "if(id % 3 = 0, null, concat('s', id % 600 + if(id % 7 = 0, 600, 0))) as source")
    out = [r.doc for r in mixing.mix_sources(rows, block=4).orderBy("slot", "place").collect()]
    assert sorted(d.doc_id for d in out) == list(range(36_000))
    sizes = Counter(d.source for d in out)
    total = sum(n**mixing.TEMPER for n in sizes.values())
    early = Counter(d.source for d in out[:9000])
    assert abs(early[None] / 9000 - sizes[None]**mixing.TEMPER / total) < 0.01
    assert all(abs(early[k] - 9000 * n**mixing.TEMPER / total) < 10 for k, n in sizes.items() if k)


def test_shards_are_gapless(docs):
    out = sharding.shard_documents(docs, 3).collect()
    assert len(out) == len(TEXTS) + 1
    for shard in range(3):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_personal_data(spark):
    text = "mail é a.b@c.de_d@e.fr 10.0.0.256 10.0.0.255, 4111 1111 1111 1111 card +49 (30) 1234567. iban GB82 WEST 1234 5698 7654 32"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    found = [(s.kind, text[s.start:s.end]) for s in row[0].base]
    assert found == [("email", "a.b@c.de"), ("email", "_d@e.fr"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    assert [(s.kind, text[s.start:s.end]) for s in row[0].added] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert row[1].base == row[1].added == []


def test_account_numbers_end_with_their_country_s_length(spark):
    # Specimen numbers, not real accounts.
    numbers = ["ES79 2100 0813 6101 2345 6789", "BE68 5390 0754 7034", "GB82WEST12345698765432"]
    text = f"{numbers[0]} EUR, {numbers[0]} {numbers[1]} BANK 12 {numbers[2]} GBP"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [text[s.start:s.end] for s in row.added] == [numbers[0], *numbers]


def test_page_layout():
    page = """<title>no</title><p>One <b>two<p>three<ul><li>a<li>b</ul><table><tr><td>long name<td>1<tr><td>x<td>2</table>
              <div style='display: none'>gone <span>too</span></div>end"""
    assert html_text.visible_text(page) == "One two\n\nthree\n\n- a\n- b\n\nlong name  1\nx          2\n\nend"
    for broken in ("", "<", "<a '", "</td></p>", "<table><td>" * 500, "<ul><li>" * 3000, "<!--", "<script>x"):
        html_text.visible_text(broken)


@pytest.mark.parametrize(("page", "text"), [
    ("<head><title>no</title><meta charset=x><body>seen", "seen"),
    ("<html><head><noscript><img src=x></noscript><style>p {}</style> <p>seen", "seen"),
    ("<head><title>no</title>seen <b>too</b>", "seen too"),
    ("<head><link rel=x><span>seen</span>", "seen"),
    ("<div>a <svg class='x'/> b</div>", "a b"),
    ("<svg><title/><defs><text>no</text></defs><g>no<text x=1>one</text><text>t<tspan>wo</tspan></text></g></svg> end", "one two end"),
    ("<div hidden><svg><text>no</text></svg></div><svg><svg><text><![CDATA[1 > 0]]></text></svg></svg>", "1 > 0"),
    ("<svg><switch><foreignObject><p>one</p></foreignObject><text>no</text></switch></svg>", "one"),
    ("<svg><path d=a/><p>seen", "seen"),
])
def test_hidden_parts_of_a_page_end(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<img alt='Bob's house'>I don't <b>know</b> it", "I don't know it"),
    ("""<p class="a"">5" wide</p><p title = 'a > b' id=c"d>6" high""", '5" wide\n\n6" high'),
    ("""<a href="x>one</a> 'two'""", "one 'two'"),
    ("<div title='a'b' hidden>no</div>yes", "yes"),
])
def test_stray_quotes_in_tags(page, text):
    assert html_text.visible_text(page) == text


def test_toxicity_learns_gapped_insults(spark):
    # Invented insults and filler words.
    rows = [(i, f"some plain words number {i} " + ("you grobnik" if i % 4 == 0 else "you friend"), int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    scores = model.scores(["you g.r.o.b.n.i.k", "g r o b n i k", "a friend of plain words", ""])
    assert (scores[:2] > 0.5).all() and (scores[2:] < 0.5).all()
    assert toxicity.with_score(labelled.limit(0), model).count() == 0


def test_no_match_is_skipped():
    # Invented words; every pair that the kernel accepts must be found.
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeo*"), rng.integers(2, 9))) for _ in range(400)] + ["grob*ik"]
    landmarks = ("abode", "baobab", "grobnik", "coda", "abcdefghijklmnopq")
    found = toxicity.Matcher(landmarks).features(words)
    for word, row in zip(words, found):
        bare = word.strip(toxicity.MARKS).replace("*", "\x01")
        for landmark, value in zip(landmarks, row):
            a, b = (np.array([[ord(c) for c in w]]) for w in (bare or "\x01", landmark))
            own = toxicity.subsequence_kernel(a, a)[0] * toxicity.subsequence_kernel(b, b)[0]
            exact = toxicity.subsequence_kernel(a, b)[0] / max(own, 1e-9) ** 0.5
            assert value == pytest.approx(exact if exact >= toxicity.WEAKEST else 0, abs=1e-4)


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (exact_dedup.exact_duplicates(none), simhash_dedup.near_duplicates(none), repeats.remove_repeats(none),
                 sharding.shard_documents(none), personal_data.find_personal_data(none), mixing.mix_sources(none, {"a": 1})):
        assert made.count() == 0


def test_documents_of_a_folder(spark, sf001):
    out = jobs.exact_duplicate_groups(spark, sf001)
    assert out.count() == jobs.documents(spark, sf001).count()
    assert out.where("kept").select("text_sha256").distinct().count() == out.where("kept").count()


@pytest.mark.parametrize("page,text", [
    ("<p>a<!-->b</p><p>c</p>", "ab\n\nc"), ("a<!--->b", "ab"), ("a<!-- x --!>b", "ab"), ("a<!-- > b", "a"), ("a<!-- -- > -->b", "ab"),
    ("<div style='visibility:hidden'>a<p style='visibility: visible'>b<i style='visibility:hidden'>c</i></p>d</div>e", "b\n\ne"),
    ("<div hidden>a<p style='visibility:visible'>b</p></div>c", "c"),
])
def test_comments_and_visible_children(page, text):
    assert html_text.visible_text(page) == text


def test_wide_and_tall_cells():
    page = "<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f</table>"
    assert html_text.visible_text(page) == "a  b     c\n   d  e  f"
    wide = "<table>" + "<tr><td colspan=1000 rowspan=1000>x<td colspan=1000>y" * 2000 + "</table>"
    tracemalloc.start()
    assert html_text.visible_text(wide).startswith("x  y")
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_many_spans_take_linear_time(spark):
    text = "ann@example.com 1.2.3.4 " * 20_000
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end, s.kind) for s in row.base] == [
        span for i in range(0, len(text), 24) for span in ((i, i + 15, "email"), (i + 16, i + 23, "ip"))]


def test_equal_texts_share_a_shard_unless_they_weigh_much(spark):
    texts = [f"group {i % 1500} " * (1 + i % 1500 % 50) for i in range(6000)] + ["heavy " * 40] * 6000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.shard_documents(docs).collect()
    shards: dict = {}
    for r in rows:
        assert r["size"] == len(texts[r.doc_id]) + 1
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(found) == 1 for text, found in shards.items() if not text.startswith("heavy"))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in Counter(r.shard for r in rows).items())


def test_light_groups_are_packed_in_few_bundles(spark, monkeypatch):
    packed = []
    monkeypatch.setattr(sharding, "BUNDLES", 32)
    monkeypatch.setattr(sharding, "pack", lambda vectors, shards, pack=sharding.pack: packed.append(len(vectors)) or pack(vectors, shards))
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)], "doc_id long, text string")
    assert sharding.shard_documents(docs, 4).count() == 2000
    assert packed[0] <= 32


def test_best_segmentations_equal_brute_force():
    vocabulary = pieces.read_vocabulary()
    segmenter = pieces.Segmenter(vocabulary)
    special = vocabulary.controls | set(vocabulary.bytes)
    scores = {p: s for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores)) if i not in special}

    def ways(rest):
        yield from [(0.0, ())] if not rest else ((scores[rest[:n]] + s, (rest[:n], *more)) for n in range(1, len(rest) + 1) if rest[:n] in scores for s, more in ways(rest[n:]))

    for word in ("▁tokenization", "▁the", "▁banana", "▁xqzj", "ing"):
        wanted = sorted((s for s, _ in ways(word)), reverse=True)[:4]
        assert [s for s, _ in segmenter.n_best(word, 4)] == pytest.approx(wanted)
        assert segmenter.solve(word)[1] == pytest.approx(wanted[0])


def test_about_as_many_pieces_as_the_library():
    text = " ".join((html_text.__doc__, pieces.__doc__, sharding.__doc__, exact_dedup.__doc__)).replace("\n", " ")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    own = len(pieces.Segmenter(pieces.read_vocabulary()).encode([text])[0][0]) // 4
    assert own == pytest.approx(len(model.encode(text)), rel=0.02)


def test_pipeline_keeps_one_of_each_text(spark, sf001):
    documents = {r.doc_id: r.text or "" for r in jobs.documents(spark, sf001).collect()}
    encoded = pieces.decode_pieces(corpus_pipeline.run(spark, sf001), pieces.read_vocabulary()).collect()
    texts = {r.doc_id: r.text for r in encoded}
    assert len(texts) == len(encoded) and all(documents[i] == text for i, text in texts.items())
    bare = [re.sub("[ \t-\r]", "", t) for t in texts.values()]
    assert len(set(bare)) == len(bare) > len(documents) / 2
    scored = toxicity.with_score(jobs.documents(spark, sf001), jobs.toxicity_model(spark, sf001)).where("score >= 0.5").collect()
    assert texts.keys().isdisjoint(r.doc_id for r in scored)
