"""The text operators on small made-up rows, odd ones included, against plain definitions of their results."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadmart.llm import (code_length, fingerprints, html_text, jaccard_join, language, licenses, mixing, neighbours, packing,
                          toxicity)
from roadmart.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def text(start, n=60, change=()):
    words = WORDS[start: start + n]
    for at in change:
        words[at] = "other"
    return " ".join(words)


#: Copies, near copies in a chain, short texts, empty and null ones, repeated rows and a row without an id.
ROWS = [(5, text(0)), (3, text(0)), (9, text(0, change=[30])), (11, text(0, change=[30, 58])), (20, text(100)), (21, "one two"),
        (22, "One  two\n"), (23, ""), (24, None), (24, None), (25, " \t"), (30, text(200)), (30, text(200)), (None, text(200)), (31, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns clash with names that operators add.
    return spark.createDataFrame([(i, t, 0.5, "x", "y") for i, t in ROWS],
                                 "doc_id long, text string, score double, class string, part string")


def test_linked_documents_match_brute_force(docs):
    sets = []
    for _, t in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    root = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min((ROWS[i][0] for i in range(len(ROWS)) if root[i] == r and ROWS[i][0] is not None), default=None) for r in root}
    want = [(ROWS[i][0], len(sets[i]), least[root[i]]) for i in range(len(ROWS))]
    got = [tuple(r) for r in jaccard_join.link_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_of_each_group_stays(docs):
    kept = jaccard_join.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 20, 21, 23, 24, 24, 25, 30, 31]


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(links).collect()} == {0}
    assert components(links).count() == 41


def test_spans_and_common_extensions():
    a, b = "the cat sat on the cat", "a cat sat on a mat"
    x, y = (fingerprints.PrefixHashes(fingerprints.characters(t)) for t in (a, b))
    assert x.span(4, 3) == x.span(19, 3) == y.span(2, 3) != x.span(5, 3)
    assert x.common_extension(3, y, 1) == len(" cat sat on ")


def test_fingerprints_tell_changed_from_foreign_text(docs):
    rows = fingerprints.fingerprint_neighbours(docs).collect()
    assert len(rows) == len(ROWS)
    prints = {}
    for r in rows:
        prints.setdefault((r.doc_id, r.n_chars), set()).add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert fingerprints.likeness(fingerprints.fingerprint(text(0)), fingerprints.fingerprint(text(0, change=[30]))) > 0.6
    assert fingerprints.likeness(fingerprints.fingerprint(text(0)), fingerprints.fingerprint("nothing alike, said another voice")) < 0.1
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")


def test_code_length_against_word_counts(spark, docs):
    got = {r.doc_id: r for r in code_length.score_texts(docs.where("doc_id is not null").dropDuplicates(["doc_id"])
                                                         .withColumn("held_out", F.col("doc_id") == 31)).collect()}
    assert got[31].held_out and got[31].n_tokens == 2 and got[31].n_known == 2
    assert got[24].n_tokens == 1 and got[23].base_score == got[24].base_score
    assert all(r.score < 0 for r in got.values())
    # Texts that were seen several times are cheaper than the uniform code.
    assert got[3].score > -len(text(0)) * 8 * math.log10(2) / 2


def test_log_kt_is_the_sequential_estimate():
    p = 1.0
    for i, bit in enumerate([1, 1, 0, 1]):
        seen = [1, 1, 0, 1][:i]
        p *= (seen.count(bit) + 0.5) / (i + 1)
    assert np.isclose(code_length.log_kt(np.array([1]), np.array([3]))[0], math.log(p), atol=1e-7)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.standard_normal(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(9)]
    odd = [(400, None), (401, [0.0] * 8), (402, [1.0, None] * 4), (403, [float("nan")] * 8), (404, []), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert got[0] == {k + 1: 300 + k for k in range(5)}
    found = total = 0
    for q in [i for i in ids if i % 50 == 0]:
        near = np.round(unit @ unit[q], 9)
        near[q] = -2
        found += len(set(ids[np.lexsort((ids, -near))[:5]]) & set(got[q].values()))
        total += 5
    assert set(got) == {0, 50, 100, 150, 200, 250, 300} and found / total >= 0.9


def test_sequences_hold_every_token_once(docs):
    rows = packing.pack_documents(docs, lengths=(16, 32)).collect()
    assert sum(r.n_tokens for r in rows) == sum(len((t or "").split()) + 1 for _, t in ROWS)
    bins = {}
    for r in rows:
        bins.setdefault((r.part, r.sequence), []).append(r)
    for held in bins.values():
        held.sort(key=lambda r: r.place)
        assert [r.place for r in held] == [sum(h.n_tokens for h in held[:k]) for k in range(len(held))]
        used = sum(r.n_tokens for r in held)
        assert {r.length for r in held} == {16 if used <= 16 else 32}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 500.0), ("b", "z", 500.0)], "top string, leaf string, supply double")
    got = {r.leaf: r.budget for r in mixing.share_out(leaves, ["top", "leaf"], {"top": {"b": 3.0}}, F.lit(400.0)).collect()}
    assert got == pytest.approx({"x": 10.0, "y": 90.0, "z": 300.0})


def test_branches_of_weight_zero_get_nothing(spark):
    leaves = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 100.0), ("b", "z", 500.0)], "top string, leaf string, supply double")
    for weights in ({"leaf": {"x": 0.0, "y": 0.0}}, {"top": {"a": 0.0}}):
        got = {r.leaf: r.budget for r in mixing.share_out(leaves, ["top", "leaf"], weights, F.lit(50.0)).collect()}
        assert got == {"x": 0.0, "y": 0.0, "z": 50.0}


def test_mixture_repeats_and_cuts_whole_documents(spark):
    docs = spark.createDataFrame([(i, "four" * 10, "en" if i < 90 else None) for i in range(100)], "doc_id long, text string, lang string")
    rows = mixing.mix_documents(docs, {"lang": F.col("lang")}, {}, budget=0.4, epochs=2).collect()
    used = [r.doc_id for r in rows]
    assert sum(i >= 90 for i in used) == 20 and sum(i < 90 for i in used) == 20
    assert len({i for i in used if i < 90}) == 20


def test_main_text_follows_the_host(spark):
    page = lambda body: (f'<html><body><header>Site</header><nav><a href="/">Home</a></nav><div class="post-{len(body)}">{body}</div>'
                         '<div class="cookie-notice">We use cookies.</div><div class="comments"><p>A reader wrote this.</p></div></body>')
    long_ = "<h2>Head &amp; tail</h2><p>First <b>line</b>&nbsp;of text, which is long enough to be running text, truly.<p>Second."
    rows = [(1, "http://a.example/1", page(long_)), (2, "http://a.example/2", page("<p>Short.")), (3, None, None), (4, "http://b.example", "just text")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & tail First line of text, which is long enough to be running text, truly. Second.", 2: "Short.", 3: "", 4: "just text"}


def test_licences_by_whole_texts(spark):
    mit = dict(reversed(licenses.KNOWN))["MIT"]
    rows = [(1, "Copyright (c) 2020 A. Author\n\n" + mit.upper()), (2, "Text.\nreleased under the MIT LICENCE\nMore."),
            (3, "This text discusses the MIT License."), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()
    assert {(r.doc_id, r.license, r.part) for r in found} == {(1, "MIT", "document"), (2, "MIT", "line")}


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    network = language.fit_language(docs.where("doc_id % 5 > 0"), 400)
    right = [r.lang == r.lang_pred for r in language.identify_language(docs.where("doc_id % 5 = 0"), network).collect()]
    assert sum(right) / len(right) > 0.95
    assert language.predict(network, [None, "", "12 34!"])[0] == ["und"] * 3


def test_insults_with_inserted_characters():
    # Made-up training sentences.
    rng = np.random.default_rng(2)
    plain = [" ".join(rng.choice(["river", "stone", "light", "garden", "window", "morning"], 12)) + "." for _ in range(120)]
    bad = [t + " You idiot." if i % 2 else t + " What a moron." for i, t in enumerate(plain[:60])]
    machine = toxicity.train(bad, plain[60:], 0.3)
    clean, rude, split = machine.score(["The morning light. A garden window.", "Such an idiot.", "Such an id-iot. An i d i o t."])
    assert clean < toxicity.THRESHOLD < min(rude, split)
    assert 0 <= machine.score([None, ""])[0] < toxicity.THRESHOLD


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.link_documents(none).count() == 0
    assert fingerprints.fingerprint_neighbours(none).count() == 0
    assert code_length.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert mixing.mix_documents(none.withColumn("lang", F.lit("en")), {"lang": F.col("lang")}).count() == 0
