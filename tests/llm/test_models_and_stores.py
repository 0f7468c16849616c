"""Classifiers on held-out documents; archives, search and mixing against plain results.

All texts are made up for the tests.
"""

import hashlib
import time
import random

import numpy as np
import pandas as pd
import pytest

from postlytics.llm import html_text, mixing, quality, topk, toxicity, warc

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Menu</a></nav>
<div class="cookie-notice">We use cookies on this site, and you must accept them to go on reading.</div>
%s<aside>Other stories</aside><section id="comments"><p>Nice article, thank you very much for writing it!</p></section>
<form><p>Sign up</p></form><footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_leaves_out_everything_around_it(tag):
    prose = "Long enough to be prose, with a comma, an &amp; and some more words in it."
    body = f"<{tag}><h1>A  title</h1><p>{prose}<br>Next\n line</p><p>{prose}<p><b>Short.</b></{tag}>"
    plain = prose.replace("&amp;", "&")
    assert html_text.main_text(PAGE % body) == f"A title\n\n{plain} Next line\n\n{plain}\n\nShort."


@pytest.mark.parametrize("start, end", [
    ('<div class="layout has-sidebar"><article>', "</article></div>"), ('<article class="post comments-open">', "</article>"),
    ('<div class="layout has-sidebar">', "</div>"),
])
def test_names_alone_do_not_drop_the_content(start, end):
    prose = "Long enough to be prose, with a comma and some more words in it."
    body = f'{start}<p>{prose}</p><div class="share">Share this</div><p>{prose}</p><p>{prose}</p><p>{prose}</p>{end}'
    assert html_text.main_text(PAGE % body) == "\n\n".join([prose] * 4)


def test_title_and_intro_beside_a_long_body_are_kept():
    prose = "A long paragraph, with a comma and many more words in it than the title has. " * 5
    html = f'<div><h1>Title</h1><p>Intro</p><div class="body">{f"<p>{prose}</p>" * 20}</div></div>'
    assert html_text.main_text(html).startswith("Title\n\nIntro\n\nA long")


def test_link_lists_in_plain_elements_are_left_out():
    links = "<div><ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(12)) + "</ul></div>"
    prose = "One short text, with a comma and some more words in it."
    html = f"<body>{links}<div><h2>Title</h2><p>{prose}</p><p>Short.</p></div>{links}</body>"
    assert html_text.main_text(html) == f"Title\n\n{prose}\n\nShort."


PROSE = "A paragraph of the article, with a comma and some more words in it."


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div>", "</div>")])
def test_headings_and_paragraphs_stay_whatever_their_name(start, end):
    parts = ['<h2 id="related-work">Related work</h2>', '<h2 id="search">Search</h2>', '<p class="notice-period">Notice is a month.</p>']
    body = start + "".join(f"{part}<p>{PROSE}</p>" for part in parts) + end
    assert html_text.main_text(PAGE % body) == "\n\n".join(f"{x}\n\n{PROSE}" for x in ("Related work", "Search", "Notice is a month."))


def test_text_around_and_between_articles_is_kept():
    body = f"<h1>Title</h1><article><p>{PROSE}</p></article><article><h2>Second</h2><p>{PROSE}</p></article>"
    assert html_text.main_text(PAGE % body) == f"Title\n\n{PROSE}\n\nSecond\n\n{PROSE}"


def test_a_list_of_sources_within_the_text_is_kept():
    sources = "".join(f'<li><a href="/{i}">Source {i}</a></li>' for i in range(4))
    html = f"<div><p>{PROSE}</p><ul>{sources}</ul><p>{PROSE}</p></div>"
    assert html_text.main_text(html) == "\n\n".join([PROSE, *(f"Source {i}" for i in range(4)), PROSE])


@pytest.mark.parametrize("unit", ["<div><p>Some text ", "<span><h2>Some text</b>", "<font>Some text<li></i>", "<ul><li><b>Some text</p>"])
def test_unclosed_tags_take_time_in_proportion(unit):
    start = time.process_time()
    assert html_text.main_text(unit * (2_000_000 // len(unit))).count("Some text") == 2_000_000 // len(unit)
    assert time.process_time() - start < 20  # a search through all open tags would take far longer


def test_no_pages_give_no_rows(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize("html", [None, "", "<p", "<nav>x</nav>", "<script>var a = '<p>';</script>", "</div></p>"])
def test_pages_without_content_are_empty(html):
    assert html_text.main_text(html) in ("", "<p")


def test_archives_round_trip(spark):
    big = "<p>" + "é" * 600
    rows = [(1, "http://a.example/x", big), (2, None, big), (3, "http://[bad", big), (4, "", None), (5, "https://b.a.example:8/q?z= 1", "é\r\n\r\nWARC/1.1"), (6, "http://c.example", "é\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(pages).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        twin = page in (1, 2)
        assert got[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if twin else "response", 3 if twin else None)
    assert warc.archive_pages(pages.where("false")).count() == 0


def test_index_finds_single_records(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://s{i % 7}.example/{i}", f"page {i}") for i in range(300)], "page_id long, url string, html string")
    monkeypatch.setattr(warc, "BLOCK_LINES", 10)
    index = warc.write_index(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    for i in (0, 5, 150, 299):
        assert warc.find_record(index, f"http://s{i % 7}.example/{i}", i)[1] == f"page {i}".encode()
    assert warc.find_record(index, "http://s1.example/2", 2) is None


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(4)
    data = {i: draw.normal(size=9).round(1).tolist() for i in range(400)}
    data |= {i: data[7] for i in range(400, 460)} | {500: None, 501: [1.0, None], 502: [float("nan")], 503: [float("inf")]}
    vectors = topk.scaled_vectors(spark.createDataFrame(list(data.items()), "vec_id long, embedding array<double>")).repartition(5)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), query_rows=2).collect()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in data.items() if i < 500}
    expected = {}
    for q in range(0, 500, 100):
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores[:10], 1)}
    assert got == expected


def test_copies_of_a_vector_in_several_partitions_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 31)]
    schema = "vec_id long, embedding array<double>"
    parts = [spark.createDataFrame(rows, schema).coalesce(1) for _ in range(3)]
    vectors = topk.scaled_vectors(parts[0].union(parts[1]).union(parts[2]))
    got = topk.top_k(vectors, vectors.where("vec_id = 30")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(29, 19, -1))


def plain_top(vectors, queries, k):
    """Every pair scored by itself; an id that comes twice has its best score."""
    best = {}
    for q, asked in queries.items():
        for i, v in vectors:
            if i != q:
                score = sum(a * b for a, b in zip(asked, v))
                best[q, i] = max(score, best.get((q, i), score))
    return sorted((q, n, i, -s) for q in queries for n, (s, i) in enumerate(sorted((-s, i) for (p, i), s in best.items() if p == q)[:k], 1))


@pytest.mark.parametrize("largest", [900, 1 << 28])
def test_top_k_of_odd_vectors_matches_single_products(spark, monkeypatch, largest):
    monkeypatch.setattr(topk, "SCORE_ROWS", 16)
    monkeypatch.setattr(topk, "SCORE_QUERIES", 3)
    draw = np.random.default_rng(6)
    # Copies, ids with two vectors, short and empty vectors, and products past the exact range of floats.
    vectors = [(i % 90, draw.integers(-largest, largest, draw.integers(0, 7)).tolist()) for i in range(120)] + [(100 + i, [largest, 5]) for i in range(30)]
    queries = {q: v for q, v in vectors[90:] if q % 4 == 0}
    schema = "vec_id long, vector array<long>"
    width = max(map(len, queries.values()))
    rows = spark.createDataFrame(vectors, schema).repartition(3)
    got = sorted(map(tuple, topk.top_k(rows, spark.createDataFrame(list(queries.items()), schema), k=7).collect()))
    assert got == plain_top([(i, v[:width]) for i, v in vectors], queries, 7)


def test_a_task_returns_its_scores_in_few_frames():
    ids = np.arange(300)
    vectors = np.stack([ids, ids[::-1]], axis=1)
    lists = topk._Lists(ids, vectors, 5)
    frames = list(lists.run(iter([pd.DataFrame({"vec_id": ids, "vector": list(vectors)})]), None))
    assert len(frames) == 1 and len(frames[0]) == 5 * len(ids)


def test_top_k_without_queries_or_vectors_gives_no_rows(spark):
    some = spark.createDataFrame([(1, [1]), (2, [2])], "vec_id long, vector array<long>")
    assert topk.top_k(some, some.where("false")).count() == topk.top_k(some.where("false"), some).count() == 0


def mix_rows(spark, sizes):
    rows = [(n, "a b c d", source) for n, source in enumerate(s for s, count in sizes.items() for _ in range(count))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_follows_the_weights(spark):
    sizes = {"big": 900, "small": 90, None: 10}
    mix = mixing.mix_sources(mix_rows(spark, sizes)).toPandas()
    assert abs(mix["words"].sum() - 4000) <= 12
    for source, size in sizes.items():
        mine = mix[mix["source"].isna() if source is None else mix["source"] == source]
        repeats = mine["weight"].iloc[0] * 1000 / size
        assert repeats <= mixing.MAX_REPEATS + 0.01 and abs(len(mine) - repeats * size) <= 1
        assert np.ptp(mine.groupby("doc_id").size().to_numpy()) <= 1


def test_exponent_meets_the_entropy_target(spark):
    shares = mixing.source_shares(spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, words long"))
    weights = [r.weight for r in mixing.temperature_weights(shares, mixing.find_exponent(shares, 0.8, 100.0)).collect()]
    assert -sum(w * np.log(w) for w in weights) / np.log(3) == pytest.approx(0.8, abs=1e-3)


def corpus(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("aeioustrnl") for _ in range(draw.randint(2, 8)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(draw.randint(30, 120))]
        bad, rude = i % 5 == 0, i % 3 == 0
        if bad:
            words = [f"{w.upper()}!!" for w in words]
        if rude:
            words[5:5] = draw.sample(["idiot", "stupid", "scum", "trash"], 2)
        rows.append((i, " ".join(words), "en", f"s{i % 4}", int(not bad), int(rude)))
    rows += [(600, None, None, None, None, None), (601, "", "en", "s1", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, toxic int")
    labels = table.where("doc_id % 2 = 0").select("doc_id", "quality", "toxic")
    return table.drop("toxic"), labels, {r[0]: r for r in rows if r[0] % 2 and r[0] < 600}


def test_classifiers_are_right_on_held_out_documents(spark):
    table, labels, held_out = corpus(spark)
    keep = {r.doc_id: r.keep for r in quality.score_quality(table, labels).collect()}
    toxic = {r.doc_id: r.toxic for r in toxicity.score_toxicity(table, labels).collect()}
    assert len(keep) == len(toxic) == 602
    assert np.mean([keep[i] == bool(r[4]) for i, r in held_out.items()]) > 0.97
    assert np.mean([toxic[i] == bool(r[5]) for i, r in held_out.items()]) > 0.97


def test_classifiers_without_labels_keep_everything(spark):
    table, labels, _ = corpus(spark)
    none, some = labels.where("false"), table.limit(5)
    assert all(r.keep for r in quality.score_quality(some, none).collect())
    assert not any(r.toxic for r in toxicity.score_toxicity(some, none).collect())
    assert quality.score_quality(table.where("false"), none).count() == 0
