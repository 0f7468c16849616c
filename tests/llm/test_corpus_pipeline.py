"""What the stages keep, on documents made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(12)

    def prose(n):
        return " ".join("".join(draw.choice("abcdefghijklm") for _ in range(draw.randint(2, 8))) for _ in range(n))

    notice = "This notice stands at the end of many pages of the site."
    good = [prose(150) for _ in range(40)]
    item = prose(40)
    texts = [f"{t}\n{notice}" for t in good]
    # The first text keeps the notice, so the near copy is one of the second.
    texts += [good[1].replace(" ", "  ") + " again", f"{prose(60)} {item} {prose(60)}", None, ""]
    junk = ["$$ ## 11 22 " * 40 + str(i) for i in range(20)]
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), 0.5, i) for i, t in enumerate(texts + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, weight double, words int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < len(texts)), 0) for i in range(len(rows)) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in mixed}
    assert len(kept) >= 38 and not set(kept) & set(range(len(texts), len(rows)))
    assert len({1, 40} & set(kept)) == 1 and 41 not in kept
    assert sum(notice in r.text for r in kept.values() if r.text) == 1
    assert all(r.n_chars == len(r.text) for r in kept.values() if r.text)
    assert all(r.words == len((r.text or "").split()) and 0 < r.weight <= 1 for r in mixed)
