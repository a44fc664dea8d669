"""The corpus operators on small made-up rows, against brute force where a result is exact."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from patchscope.llm import quality
from patchscope.llm.components import components
from patchscope.llm.decontaminate import drop_leaks, find_leaks
from patchscope.llm.embeddings import embedding_groups
from patchscope.llm.fingerprints import fingerprint
from patchscope.llm.html import extract_main_text, main_text
from patchscope.llm.mixing import fit_as_table, fit_in_memory, fit_marginals, keep_chances, learn_topics, mix, with_topics
from patchscope.llm.quality import drop_low_quality, score_quality
from patchscope.llm.simhash import drop_simhash_duplicates, segment_radii, simhash_groups
from patchscope.llm.suffix_array import drop_repeated_bytes, suffix_array
from patchscope.llm.suffix_trees import drop_repeated_passages, drop_repeated_words
from patchscope.llm.tokens import window_anchors
from patchscope.llm.urls import judge_urls
from patchscope.llm.warc import archive_round_trip

#: The extra columns have names that operators use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, doc string, key int, spans int, fingerprint int"


def _words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["alpha", "béta", "gamma,", "delta", "of", "the", "x"]) + str(draw.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    shared, long = _words(1, 30), _words(2, 4000)
    texts = [None, "", " \n ", "one", shared, shared, _words(3, 20) + "\n" + shared, long, long + " end", "e" * 300, "e" * 300,
             shared + " " + _words(4, 9) + " " + shared]
    found = [(i, t, None if i % 3 else "en", "s", 0, "d", 1, 2, 3) for i, t in enumerate(texts)]
    return [*found, found[4], (None, shared, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _brute(rows, window, split, join):
    order = lambda i: -1 if i is None else i
    tokens = [(order(r[0]), split((r[1] or "").encode())) for r in rows]
    first = {}
    for doc, found in tokens:
        for at in range(len(found) - window + 1):
            seen = join.join(found[at : at + window])
            first[seen] = min(doc, first.get(seen, doc))
    for doc, found in tokens:
        gone = [False] * len(found)
        for at in range(len(found) - window + 1):
            if first[join.join(found[at : at + window])] < doc:
                gone[at : at + window] = [True] * window
        yield doc, len(found), sum(gone), join.join(t for t, g in zip(found, gone) if not g)


def test_repeated_bytes_and_words_match_brute_force(docs, rows):
    got = drop_repeated_bytes(docs, 50).collect()
    want = _brute(rows, 50, lambda b: [b[i : i + 1] for i in range(len(b))], b"")
    key = lambda r: -1 if r.doc_id is None else r.doc_id
    assert sorted((key(r), r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == sorted(want)
    got = drop_repeated_words(docs, 13).collect()
    assert sorted((key(r), r.n_words, r.n_removed, b" ".join(r.kept.encode().split())) for r in got) == sorted(
        _brute(rows, 13, bytes.split, b" "))


def test_passages_keep_columns_and_untouched_texts(docs):
    kept = drop_repeated_passages(docs, 13)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.where("doc_id is not null").collect()}
    assert texts[2] == " \n " and texts[6] == _words(3, 20) and 5 not in texts


@pytest.mark.parametrize("size", [0, 1, 5, 60])
def test_suffix_array(size):
    codes = np.random.default_rng(size).integers(1, 3, size)
    assert suffix_array(codes).tolist() == sorted(range(size), key=lambda i: codes[i:].tolist())


@pytest.mark.parametrize("depth", [1, 7, 50])
def test_suffix_array_to_a_depth(depth):
    codes = np.tile(np.random.default_rng(depth).integers(1, 256, 70), 3)
    prefixes = [codes[i : i + depth].tolist() for i in suffix_array(codes, depth)]
    assert len(prefixes) == len(codes) and prefixes == sorted(prefixes)


def test_byte_anchors_are_short_and_depend_on_the_window_alone():
    data = np.random.default_rng(0).integers(97, 123, 5000).astype(np.uint8)
    anchors = window_anchors(data, 50)
    assert [window_anchors(data[i : i + 50], 50)[0] for i in range(0, 4951, 9)] == anchors[::9].tolist()
    assert (anchors < 1 << 40).mean() > 0.9  # they are a large part of what is shuffled


def test_simhash_groups(spark, docs, rows):
    found = simhash_groups(docs, 4, 4).collect()
    assert len(found) == len(rows)
    prints = {fingerprint(r[1], 4) for r in rows}
    near = {p: {q for q in prints if (p ^ q).bit_count() <= 4} for p in prints}
    for r in found:
        reached, new = set(), {r.fingerprint & (2**64 - 1)}
        while new:
            reached |= new
            new = {q for p in new for q in near[p]} - reached
        assert r.component_id == min(d[0] for d in rows if d[0] is not None and fingerprint(d[1], 4) in reached)
    assert sum(r + 1 for r in segment_radii(4)) > 4  # else a pair could differ by more in every segment
    kept = drop_simhash_duplicates(docs)
    assert kept.columns == docs.columns and {0, 3, 7} <= {r.doc_id for r in kept.collect()}
    assert {4, 5} & {r.doc_id for r in kept.collect()} == {4}


def test_texts_that_share_an_id_are_judged_apart(spark):
    one, two, three = (_words(i, 60) for i in range(3))
    rows = [(1, one), (2, one), (2, two), (2, two), (None, one), (None, three), (None, three), (3, None), (None, "")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, row_key string")
    kept = drop_simhash_duplicates(docs)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, one), (2, two), (None, three), (3, None)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(41)}


def test_embeddings_link_within_labels_only(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal(16)
    near = [(base + 0.05 * draw.standard_normal(16)).tolist() for _ in range(6)]
    rows = [(i, v, 1) for i, v in enumerate(near)] + [(6, near[0], 2), (7, near[0], None), (8, None, 1), (9, [0.0] * 16, 1),
                                                      (10, [float("nan")] * 16, 1), (11, [], 1), (0, near[0], 1)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        [(i, 5, 0, i == 0) for i in range(6)] + [(i, 0, i, True) for i in range(6, 12)] + [(0, 5, 0, True)])


def test_leaks_with_replaced_words(spark):
    item = [f"w{i}" for i in range(20)]
    changed = ["other" if i in (6, 13) else w.upper() + "," for i, w in enumerate(item)]
    half = item[:9] + [f"v{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(half)), (3, None), (4, "start " + " ".join(item)), (5, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 7), (4, 7)}
    assert {r.doc_id for r in drop_leaks(docs, items).collect()} == {2, 3, 5}


def _most_agreeing(text, item, stretch=13):
    """Brute force: lay the item over the text at every shift and count equal words in every stretch."""
    words, item = ([w for w in re.split(r"[\W_]+", (t or "").lower()) if w] for t in (text, item))
    length = min(stretch, len(item))
    best = max((sum(0 <= i + s < len(words) and words[i + s] == item[i] for i in range(at, at + length))
                for s in range(-len(item), len(words)) for at in range(len(item) - length + 1)), default=0)
    return best, best >= math.ceil(length * 0.8)


def test_leaks_match_brute_force(spark):
    draw = random.Random(4)
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in (5, 6, 7, 8, 10, 12, 13, 20)] + [(99, None)]
    docs = []
    for i in range(240):
        n, item = items[i % 8]
        words = item.split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = "other"
        docs.append((i // 2, f"{_words(i, 5)}. {' '.join(words).upper()}, {_words(i + 1, 5)}", "clash", 1))
    docs += [docs[0], (None, docs[5][1], "clash", 1), (1, None, None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, text_key string, _id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.agreeing) for r in find_leaks(table, benchmark).collect()}
    want = {(d[0], n, _most_agreeing(d[1], t)[0]) for d in docs for n, t in items if t and n > 5 and _most_agreeing(d[1], t)[1]}
    assert found == want and {n for _, n, _ in found} == {6, 7, 8, 10, 12, 13, 20}
    left = drop_leaks(table, benchmark)
    assert left.columns == table.columns
    leaking = lambda text: any(t and n > 5 and _most_agreeing(text, t)[1] for n, t in items)
    assert sorted(map(str, left.collect())) == sorted(str(Row(**dict(zip(table.columns, d)))) for d in docs if not leaking(d[1]))


def test_main_text():
    page = ('<body class="has-sidebar"><header><h1>Site</h1></header><nav>a b</nav><div id="content"><h2>Short</h2><p>Some words '
            'in a first paragraph &amp; <i>in</i>line.<div class="notice">Look here</div><p>More words.</div>'
            '<section id="comments"><p>Nice article, thanks a lot!</p></section><footer>foot</footer>')
    assert main_text(page, {}) == "Short Some words in a first paragraph & inline. More words."
    assert main_text(None, {}) == main_text("<nav>only a menu</nav>", {}) == ""


def test_all_articles_and_whole_class_names():
    page = ('<nav>menu</nav><article><p class="form-factor">One phone.</p><p>More of it.</p></article><article>The second one has some words too.'
            '<div class="comment-list">So true!</div></article><div class="site-header-wrapper">Site</div>')
    assert main_text(page, {"article": 0.0, "/article": 0.0}) == "One phone. More of it. The second one has some words too."


@pytest.mark.parametrize("broken", ["<p ", "<p a='", "<p a=\"", "<!", "<div>", "<div></b>", "<article><nav>", "<script", "<!--", "</"])
def test_broken_markup_takes_linear_time(broken):
    start = time.process_time()
    main_text("Words. " + broken * (300_000 // len(broken)), {})
    assert time.process_time() - start < 5


def test_pages_without_html(spark):
    rows = [(1, "u", None), (None, None, "<article><p>Two words</article>"), (3, "u", "")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in found} == {(1, ""), (None, "Two words"), (3, "")}


def test_archives_hold_each_payload_once(spark):
    page = "é" * 700_000
    rows = [(1, "http://a/ä", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    chunks = archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    last = {r.page_id: r for r in chunks if r.last}
    assert {i: (r.record_type, r.refers_to) for i, r in last.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    assert all(last[i].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in rows)
    parts = sorted((r.chunk_no, bytes(r.data)) for r in chunks if r.page_id == 2)
    assert len(parts) > 1 and b"".join(p for _, p in parts).decode() == page and last[1].url == "http://a/ä"


def test_urls_by_stated_and_mined_rules(spark):
    pages = [(i, f"http://bad.site/{i}") for i in range(30)] + [(i, f"http://good.site/{i}") for i in range(30, 60)]
    pages += [(60, None), (61, "no scheme"), (62, "http://WWW.Site.com/en/x?y")]
    labels = spark.createDataFrame([(i, i < 30) for i in range(60)], "page_id long, unwanted boolean")
    table = spark.createDataFrame(pages, "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(table, labels, ["site.com/en/"], ["com/"]).collect()}
    assert all(found[i].verdict == ("block" if i < 30 else "allow") for i in range(62))
    assert (found[62].host, found[62].path, found[62].rule, found[62].verdict) == ("www.site.com", "/en/x", "site.com/en/", "allow")
    assert {r.verdict for r in judge_urls(table, labels.limit(0), [], []).collect()} == {"allow"}


def test_quality_on_held_out_documents(spark):
    rows = [(i, _words(i, 60) if i % 3 else "BUY NOW!! " * 30, "en", None) for i in range(300)] + [(300, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    found = {r.doc_id: r.quality for r in score_quality(docs, labels).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(150, 300)) and found[300] is not None
    assert drop_low_quality(docs, labels.limit(0)).count() == 301


def test_lessons_come_from_all_documents(spark, monkeypatch):
    # One document in a hundred is bad; the metadata tells it by its source, and copies count once.
    views = [(np.eye(3, dtype=np.float16)[i % 3], np.array([9 if i % 100 else -9], np.float16)) for i in range(5000)]
    rows = [(bytearray(t.tobytes()), bytearray(m.tobytes()), (i * 0x9E3779B97F4A7C15 + 2**63) % 2**64 - 2**63) for i, (t, m) in enumerate(views)]
    others = spark.createDataFrame(rows + rows[:1] * 3000, "text binary, meta binary, turn long")
    monkeypatch.setattr(quality, "LESSONS", 400)
    found = quality.lessons(others, [np.zeros(4), np.array([0.0, 1.0])], 0.9)
    again = quality.lessons(others.repartition(5), [np.zeros(4), np.array([0.0, 1.0])], 0.9)
    text, good = found[0]
    assert text.shape[1] == 3 and 250 < good.sum() < 470 and 0 < (good == 0).sum() <= 50
    assert all(np.array_equal(a, b) for x, y in zip(found, again) for a, b in zip(x, y))
    assert [len(y) for _, y in quality.lessons(others.limit(0), [np.zeros(4), np.zeros(2)], 0.5)] == [0, 0]


def test_a_few_toxic_words_in_a_long_good_text(spark):
    # The insults and texts are made up for this test.
    insults = ["blockhead", "nitwit", "numbskull", "dimwit", "halfwit", "dunce"]

    def text(i):
        words = _words(i, 40 + 30 * (i % 20)).split()
        for k in range(3 if i % 5 == 0 else 0):
            words.insert((i * 7 + 11 * k) % len(words), insults[(i // 5 + k) % 6].upper() + "!")
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i), "en", "s") for i in range(600)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in drop_low_quality(docs, labels).collect()}
    assert {i for i in kept if i >= 300} == {i for i in range(300, 600) if i % 5}


def test_marginals_are_met():
    words = np.array([50.0, 10, 30, 10])
    codes, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.6, 0.4])]
    share = fit_marginals(words, codes, targets)
    assert all(np.allclose(np.bincount(c, share), t) for c, t in zip(codes, targets))
    chance = keep_chances(words, share, 0.5)
    assert chance.max() <= 1 and np.isclose((chance * words).sum(), 50)


def test_a_rare_topic_among_many_copies(spark):
    texts = [" ".join(f"{letter}{k}" for k in range(9)) for letter in "abcdefgh"]
    rows = [(i, texts[0 if i < 4000 else 1 + i % 6], "en", "s") for i in range(6000)] + [(6000, texts[7], "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    topics = learn_topics(docs)
    assert np.array_equal(topics, learn_topics(docs.repartition(7)))
    assert with_topics(docs, topics).select("text", "topic").distinct().select("topic").distinct().count() == 8


def test_small_sources_have_their_own_target(spark):
    rows = [(i, "some words " * (1 if i % 1500 == 7 else 2), "en", f"s{i % 1500}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mix(docs, kept=0.9, targets={"source_group": {"s7": 1.0}}).collect()
    assert {r.doc_id for r in found} == {7, 1507}


def test_cells_fit_alike_in_memory_and_as_a_table(spark):
    rows = [("a", "en", 0, 500), ("a", "de", 0, 40), ("b", "en", 0, 90), ("b", "de", 0, 10), ("", "en", 0, 5)]
    cells = spark.createDataFrame(rows, "source_group string, lang_group string, topic int, words long").coalesce(1)
    for targets in (None, {"source_group": {"a": 1.0, "b": 1.0}}):
        one, two = (sorted(map(tuple, fit(cells, 0.5, 0.7, targets).collect())) for fit in (fit_in_memory, fit_as_table))
        assert [r[:3] for r in one] == [r[:3] for r in two]
        assert np.allclose([r[3:] for r in one], [r[3:] for r in two], atol=1e-6)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for found in (drop_repeated_bytes(none), drop_repeated_passages(none), simhash_groups(none), drop_simhash_duplicates(none),
                  drop_leaks(none, items), drop_low_quality(none, labels), mix(none), extract_main_text(pages),
                  archive_round_trip(pages), embedding_groups(vectors)):
        assert found.count() == 0
    assert 0 < mix(docs).count() < docs.count()
