"""Operators on small made-up rows, compared with brute force, exact round trips or held-out accuracy."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from streamworks.llm import (
    bpe, brown_lm, fingerprints, main_text, near_vectors, packing, repeats, samples, simhash_dedup, site_quality, toxicity,
)
from streamworks.llm.scratch import Scratch

DOCS = "doc_id long, text string, source string, lang string, id string, first string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _prose(rng, count, words=400):
    """Made-up prose from a small vocabulary."""
    return " ".join(f"w{int(rng.paretovariate(1) * 7) % words}" for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, near copies, shared passages, runs, and odd ones."""
    rng = random.Random(5)
    made = [_prose(rng, rng.randint(1, 120)) for _ in range(60)]
    passage = _prose(rng, 60)
    made += [made[3], made[3], made[4] + " more", f"{_prose(rng, 30)} {passage} {_prose(rng, 9)}", f"x {passage}",
             "der " * 90, "a b " * 50, None, "", " \n\t ", "A b  c\n\n d", "Été <|endoftext|> \U0001f600", "z" * 5000,
             _prose(rng, 3000)]
    return dict(enumerate(made, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en", "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _reachable(ids, linked):
    lowest = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a in ids:
            best = min([lowest[b] for b in ids if linked(a, b)] + [lowest[a]])
            changed |= best != lowest[a]
            lowest[a] = best
    return lowest


def test_fingerprint_groups_equal_brute_force(docs, texts, nothing):
    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in texts.items()}
    groups = _reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in found} == {
        i: (prints[i], groups[i]) for i in texts}
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_look_ups_are_never_broadcast(spark):
    prints = spark.range(9).selectExpr("id", "xxhash64(id) AS fingerprint", "id AS group")
    plan = simhash_dedup.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("distance, count", [(4, 3), (4, 2), (3, 4), (0, 3), (7, 3)])
def test_segments_miss_no_pair(distance, count):
    plan = simhash_dedup.segments(distance, count)
    assert sum(bits for _, bits, _ in plan) == 64
    assert sum(radius + 1 for _, _, radius in plan) == distance + 1


@pytest.mark.parametrize("size", [20, 8, 5])
def test_repeated_windows_equal_brute_force(docs, texts, nothing, size):
    seen, expected = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - size + 1):
            window = tuple(words[s:s + size])
            if window in seen:
                gone[s:s + size] = [True] * size
            seen.add(window)
        expected[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = repeats.cut_repeats(docs, size=size)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == expected
    assert repeats.cut_repeats(nothing, size=size).count() == 0


def test_packing_tiles_all_tokens(spark, docs, texts, nothing):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    scratch = Scratch(spark, "test")
    tokens = packing.token_table(docs, TOKENIZER, scratch)
    sequences = {r.sequence_id: r.input_ids for r in packing.sequences(tokens, scratch, 64).collect()}
    pieces = packing.pieces(tokens, 64).collect()
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
    for r in pieces:
        expected = ids[r.doc][r.start:r.start + r.length]
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == expected
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == expected
    assert all(len(s) == 64 for i, s in sequences.items() if i < max(sequences))
    assert packing.pieces(packing.token_table(nothing, TOKENIZER, scratch)).count() == 0


def test_encoding_equals_the_library_and_decodes_exactly(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = docs.select("doc_id", bpe.round_trip(F.col("text"), TOKENIZER).alias("r"),
                        bpe.decode(bpe.encode(F.col("text"), TOKENIZER), TOKENIZER).alias("again")).collect()
    for r in found:
        assert r.r.ids == tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.r.decoded == r.again == (texts[r.doc_id] or "")


def test_base_scores_are_exact_and_the_model_beats_them(docs, texts, nothing):
    found = {r.doc_id: r for r in brown_lm.score(docs, F.col("doc_id") % 5 != 0, classes=8, rounds=4).collect()}
    split = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    counts = Counter(w for i, words in split.items() if i % 5 for w in words)
    total, known = sum(counts.values()), len(counts)
    for i, words in split.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words)
        assert row.base_score == pytest.approx(base)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert brown_lm.score(nothing, F.lit(True)).count() == 0


def test_words_with_classes_grow_with_the_corpus(spark, monkeypatch):
    joined, join = [], brown_lm.join_classes

    def counted(*args):
        found = join(*args)
        joined.append(found[0].count())
        return found

    monkeypatch.setattr(brown_lm, "join_classes", counted)
    monkeypatch.setattr(brown_lm, "_FORMING", 0.02)
    for words in (40, 160):
        texts = [(i, f"the noun{i % words} will verb{i % words} the cat will run the dog will sit") for i in range(words * 12)]
        docs = spark.createDataFrame([*texts, (-1, "the noun1 will verb2"), (-2, "will noun1 the verb2")], "doc_id long, text string")
        scores = {r.doc_id: r.score for r in brown_lm.score(docs, F.col("doc_id") >= 0, classes=10, rounds=2).collect()}
        assert scores[-1] > scores[-2] + 1
    assert joined[0] >= 40 and joined[1] >= 160


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[i % 12] + rng.normal(size=6) * 0.25).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [
        (300, vectors[0], 0), (301, vectors[0], None), (302, None, 0), (303, [0.0] * 6, 0), (304, [float("nan")] * 6, 0),
        (305, [None] * 6, 0), (306, [], 0), (307, vectors[0][:3], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    good = {i: (label, len(v), np.array(v) / np.linalg.norm(v)) for i, v, label in rows if i <= 300 or i == 307}

    def linked(a, b):
        return a == b or (a in good and b in good and good[a][:2] == good[b][:2]
                          and float(good[a][2] @ good[b][2]) >= 0.93)

    ids = [r[0] for r in rows]
    lowest = _reachable(ids, linked)
    expected = {a: (sum(linked(a, b) for b in ids) - 1, lowest[a], lowest[a] == a) for a in ids}
    for leaf in (16, 4096):
        found = near_vectors.near_vectors(frame, leaf=leaf).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert near_vectors.near_vectors(frame.where("false")).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "</p><p>x";</script></head><body>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id=main><article><h1>Head &amp; line</h1><p>One  <b>bold</b>
word.<p>Tiny.</p><form>Mail <input></form><div class="ad">Buy</div><ul><li>Item</ul></article>
<aside>Side</aside><section class="comments"><p>A long reader comment that says very much indeed.</p></section></div>
<footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == "Head & line\nOne bold word.\nTiny.\nItem"
    assert [main_text.main_text(p) for p in ("", "<p>", "plain text", "<nav>x</nav>")] == ["", "", "plain text", ""]


@pytest.mark.parametrize("before, after", [
    ('<body><div class="layout has-sidebar"><article>', "</article></div>"),
    ('<body><div class="content-sidebar-wrap"><article>', '</article><div class="sidebar">Side</div></div>'),
    ('<body><div id="no-comments"><div>', "</div></div>"),
    ("<body><form><div>", "</div></form>"),
    ("<body><form><input><main>", "</main></form>"),
    ("<html><head><title>T</title><body><article>", "</article>"),
    ("<head><meta charset=utf-8><article>", "</article>"),
])
def test_wrappers_of_an_article_are_not_furniture(before, after):
    body = "A long first paragraph of the text.\nA second one that says about as much."
    page = before + "".join(f"<p>{line}</p>" for line in body.split("\n")) + after
    assert main_text.main_text(page) == body
    comments = '<section class="comments"><article>A long comment by a reader who likes to write.</article></section>'
    if "<article>" in before:
        assert main_text.main_text(page + comments) == body
    assert main_text.main_text("<p>Text <button>Share</button> goes on") == "Text goes on"


@pytest.mark.parametrize("page", [
    "<div><h1>Title</h1><p>Lead</p><div>{}</div><p>End</p></div>",
    "<table><tr><td><h1>Title</h1><p>Lead</p></td><td>{}</td></tr><tr><td>End</td></tr></table>",
    "<main><h1>Title</h1><p>Lead</p><article>{}</article><p>End</p></main>",
])
def test_short_lines_beside_a_long_element_stay(page):
    body = [f"Paragraph {i} of the text, " + "which goes on for long, " * 20 + "ends." for i in range(9)]
    links = "<ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul>"
    found = main_text.main_text("<body>" + links + page.format("".join(f"<p>{p}</p>" for p in body)))
    assert found.split("\n") == ["Title", "Lead", *body, "End"]
    loose = f"<body>{links}<article><p>{body[0]}<p><a href=/b>Source</a></article><p>{body[1]}"
    assert main_text.main_text(loose).split("\n") == [body[0], "Source", body[1]]


def test_pages_that_mark_no_article_lose_what_surrounds_it():
    body = [f"Paragraph {i} of the text, " + "which goes on for long, " * 9 + "ends." for i in range(4)]
    text = "".join(f"<p>{p}</p>" for p in body)
    page = (f"<body><p>We bring you the best</p><p>Call us: 555 0100</p><div><h1>Title</h1><p>Posted by Ann on May 3</p>"
            f"<p>By the sea</p>{text}<h2>More</h2><p>Short.</p></div><p>© 2024 A Firm. All rights reserved.</p></body>")
    assert main_text.main_text(page).split("\n") == ["Title", "By the sea", *body, "More", "Short."]


def test_an_article_keeps_its_headline():
    page = ('<body><header><h1>Site</h1></header><article><header class="entry-header"><h1>Head <b>line</b></h1>'
            "<p>Ann, May 3</p></header><p>The text of it.</p><aside><h2>Aside</h2></aside></article></body>")
    assert main_text.main_text(page) == "Head line\nThe text of it."


def test_labelled_texts_with_one_opening_all_count(spark):
    banner = "all texts of this site open with this line"
    rows = [(i, f"{banner} {i // 2}", "s", "en", "x", "y") for i in range(40)]  # each text twice
    docs = spark.createDataFrame(rows, DOCS)
    marks = spark.createDataFrame([(i, int(i < 10 or i == 39)) for i in range(40)], "doc_id long, toxic int")
    found = samples.labelled_sample(docs, marks, "toxic", 100).collect()
    assert sorted((r.text, r.label) for r in found) == sorted(
        {(text, int(i < 10 or i == 39)) for i, text, *_ in rows})


def test_toxic_words_are_tagged_and_scored(spark, nothing):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        words, toxic = _prose(rng, 40).split(), i % 5 == 0
        if toxic:
            words[7:9] = ["Badword", rng.choice(["awfulness", "awfully"])]  # made-up insults
        rows.append((i, " ".join(words), "s", "en", "x", "y"))
        labels.append((i, int(toxic), 1))
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    model = toxicity.learn(docs, marks.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    for r in found:
        assert (r.t.score >= 0.3) == (r.doc_id % 5 == 0)
        assert [r.text[s.start:s.end].split()[0] for s in r.t.spans] == ["Badword"] * (r.doc_id % 5 == 0)
    unlearned = toxicity.learn(docs, marks.where("false"))
    assert docs.where(toxicity.toxicity(F.lit(None).cast("string"), unlearned)["score"] >= 0.3).count() == 0


def test_quality_shrinks_sparse_sites_and_keeps_good_texts(spark, nothing):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        good = i % 4 != 0
        text = _prose(rng, 80) if good else "BUY!! NOW!! " * 30 + _prose(rng, 3).upper()
        rows.append((i, text, "big" if i else "small", None if i % 2 else "en", "x", "y"))
        labels.append((i, int(good)))
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")
    weights = site_quality.learn_style(docs, marks.where("doc_id < 200"))
    found = {r.doc_id: r for r in site_quality.quality(docs, weights).collect()}
    assert all(r.kept == (i % 4 != 0) for i, r in found.items())
    assert found[0].text_score < found[0].host_share < 1
    assert site_quality.quality(nothing, weights).count() == 0


def test_fingerprint_neighbours_and_following_documents(spark, docs, texts, nothing):
    ids = sorted(texts, reverse=True)
    following = fingerprints.with_following(docs, ranges=5).collect()
    assert {r.id: r.next_id for r in following} == dict(zip(ids, [*ids[1:], ids[0]]))
    prints = fingerprints.fingerprints(docs, ["doc_id"]).collect()
    by_id = {r.doc_id: (r.high, r.low) for r in prints}
    assert len(prints) == len(texts) and by_id[13] == by_id[70] == by_id[71]
    base = random.Random(4).sample(range(2 ** 62), 40)
    rows = [(h ^ (1 << f if f else 0), h) for h in base for f in (0, 5, 40)] + [(base[0] ^ 15, base[0])]
    found = fingerprints.near_fingerprints(spark.createDataFrame(rows, "high long, low long"), 3).collect()
    expected = {(a, b) for a in set(rows) for b in set(rows)
                if a < b and (a[0] ^ b[0]).bit_count() + (a[1] ^ b[1]).bit_count() <= 3}
    assert {((r.high, r.low), (r.other_high, r.other_low)) for r in found} == expected
    assert fingerprints.fingerprints(nothing, ["doc_id"]).count() == 0
    assert fingerprints.with_following(nothing).count() == 0
