"""Periodic runs, collocations and quality rules against plain restatements.

All texts are made up for the tests.
"""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest

from postlytics.llm import outliers, phrases, repeats

DOCS = "doc_id long, lang string, source string, text string, runs string, peers string, phrase string"


def docs(spark, texts, lang="en"):
    rows = [(i, lang if isinstance(lang, str) else lang[i], f"s{i % 2}", t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words_of(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    """Every longest stretch with a period, smallest period first."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            inside = any(a <= i and j + q <= a + n and q % p == 0 for a, n, p in found)
            if j - i + q >= max(6, 4 * q) and not inside:
                found.append((i, j - i + q, q))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repeating_texts():
    draw = random.Random(11)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "É é É é É é É é", "a b a b a b a b b b b b b b a b a b a b a b"]
    for _ in range(150):
        words = [draw.choice("abc") for _ in range(draw.randint(1, 40))]
        for _ in range(draw.randint(0, 3)):
            unit = [draw.choice("ab") for _ in range(draw.randint(1, 9))]
            at = draw.randrange(len(words))
            words[at:at] = unit * draw.randint(2, 7) + unit[: draw.randint(0, len(unit))]
        texts.append("  ".join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("size", [1 << 22, 40])
def test_runs_and_collapsed_texts_match_a_plain_search(spark, monkeypatch, repeating_texts, size):
    monkeypatch.setattr("postlytics.llm.words.PORTION_BYTES", size)
    got = {r.doc_id: r for r in repeats.collapse_repeats(docs(spark, repeating_texts)).collect()}
    assert len(got) == len(repeating_texts)
    for i, text in enumerate(repeating_texts):
        words, runs = words_of(text), plain_runs(words_of(text))
        assert [tuple(r) for r in got[i].runs] == runs, text
        gone = {j for a, n, p in runs for j in range(a + p, a + n)}
        assert (got[i].n_words, got[i].collapsed) == (len(words), " ".join(w for j, w in enumerate(words) if j not in gone))


def test_run_report_names_the_most_repeated_run(spark):
    report = repeats.run_report(repeats.collapse_repeats(docs(spark, ["x", "a b a b a b a b q c c c c c c q d d d d d d", None]))).collect()
    assert [tuple(r)[:6] for r in sorted(report)] == [(0, 0, *[None] * 4), (1, 3, 9, 6, 1, 6000), (2, 0, *[None] * 4)]


def test_an_empty_table_gives_no_rows(spark):
    none = docs(spark, [])
    assert repeats.run_report(repeats.collapse_repeats(none)).collect() == []
    assert phrases.collocations(none).collect() == []
    assert outliers.apply_quality_rules(none).collect() == []


def plain_collocations(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        parts = {p[i:j]: True for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and 100 * a >= 80 * n[p[i:j]]}
        scored = []
        for p in frequent.keys() - parts.keys():
            score, k = min((2000000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_collocations_match_a_plain_count(spark, bits):
    draw = random.Random(4)
    texts = [None, "", ".", "..!", "one"]
    for _ in range(200):
        texts.append("".join(draw.choice(["New", "york", "City", "é", "of", "A", "𝒳"]) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", "\v"]) for _ in range(40)))
    langs = [draw.choice(["en", "de", None, "und"]) for _ in texts]
    got = sorted(map(tuple, phrases.collocations(docs(spark, texts, langs), min_count=8, top=150, filter_bits=bits).collect()))
    assert got == plain_collocations(zip(langs, texts), 8, 150)


def test_rare_phrases_of_frequent_pairs_do_not_leave_a_task(spark, monkeypatch):
    texts = ["a b", "b c", "d e f"] * 10 + ["a b c"]
    count, left = phrases.count_phrases, {}

    def watch(relation, size, shorter, same, min_count):
        left[size] = {r.phrase for r in count(relation, size, shorter, same, 1).collect()}
        return count(relation, size, shorter, same, min_count)

    monkeypatch.setattr(phrases, "count_phrases", watch)
    got = {r.phrase: r.a for r in phrases.collocations(docs(spark, texts), min_count=8).collect()}
    assert got == {"a b": 11, "b c": 11, "d e f": 10}
    assert left[3] == {"d e f"}


def test_distinct_words_of_a_portion_are_stored_as_one_string(spark):
    rows = phrases.occurrences(docs(spark, ["B a, a\u2003é  b", None, ""], ["en", "de", "de"]).select("lang", "text")).collect()
    assert {r.lang: r.words.split(" ") for r in rows} == {"en": [".", "b", "a", "a\u2003é"], "de": ["."]}


def test_the_filter_knows_the_phrases_of_every_language(spark):
    known = [("en", "a b"), ("de", "b c"), ("en", "é d"), ("de", "a a")]
    marks = phrases.frequent_filter(spark.createDataFrame(known, "lang string, phrase string").coalesce(1), 2)
    asked = [(lang, f"{a} {b}") for lang in ("en", "de") for a in "abcdé" for b in "abcdé"]
    found = [x for x in asked if phrases._frequent(phrases._joined(phrases._hashes(x[0], x[1].split(" ")), 2), marks)[0]]
    assert sorted(found) == sorted(known)


def test_words_of_a_portion_take_little_more_memory_than_its_text():
    text = " ".join(f"w{i % 5000}," if i % 9 == 0 else f"w{i % 5000}" for i in range(400_000)).encode()
    tracemalloc.start()
    try:
        coded = phrases.coded_words([text, b"Last one"])
        peak = tracemalloc.get_traced_memory()[1] + coded.nbytes
    finally:
        tracemalloc.stop()
    assert coded.slice(0, 5).to_pylist() == [".", "w0", ".", "w1", "w2"] and coded.slice(len(coded) - 3).to_pylist() == [".", "last", "one"]
    assert peak < 6 * len(text)


def test_counts_behind_the_quality_rules(spark, repeating_texts):
    texts = [*repeating_texts, "é #a\n\n é #a\né #a\n \n|", "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 2 + "x", "a\x1cb c\x85d"]
    got = {r.doc_id: r for r in outliers.apply_quality_rules(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == want, text
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (got[i].base_failed, got[i].kept) == (failed, not failed)


def test_documents_unlike_their_group_are_rejected(spark, monkeypatch):
    monkeypatch.setattr(outliers, "MIN_GROUP", 100)
    draw = random.Random(8)

    def text(low, high, mark=""):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(low, high))) + mark for _ in range(60))

    ordinary = [text(3, 8) for _ in range(300)]
    odd = [text(3, 8, "$$"), text(30, 50), text(1, 1)]
    alone = [text(30, 50)]
    # Long words are usual in the second language; the last document has no peers to compare with.
    texts, langs = [*ordinary, *odd, *[text(30, 50) for _ in range(250)], *alone], ["en"] * 303 + ["de"] * 250 + ["fr"]
    got = {r.doc_id: r.kept for r in outliers.apply_quality_rules(docs(spark, texts, langs)).collect()}
    assert {i for i, kept in got.items() if not kept} == {300, 301, 302}
