"""The stages together on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghil") for _ in range(rng.randint(2, 9))) for _ in range(n))
    texts = {i: f"Site menu\n{prose(120)}" for i in range(40)}
    passage = prose(20)
    texts |= {50: texts[7], 51: texts[8] + " more", 52: f"{prose(60)} {passage} {prose(60)}",
              53: " ".join(w.upper() + "!!" for w in prose(90).split()), 54: None, 55: "too short"}
    texts |= {60 + i: " ".join(w.upper() + "##" for w in prose(90).split()) for i in range(9)}
    rows = [(i, t, "en", None if i == 3 else "web", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 53), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == list(range(40))
    assert out[5].text == texts[5].split("\n")[1] and out[5].n_chars == len(out[5].text)
    assert out[3].text == texts[3]
    assert all(len(r.segmentations) == 2 for r in out.values())


def test_one_whole_text_of_a_large_group_of_copies_stays(spark, tmp_path):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghil") for _ in range(rng.randint(2, 9))) for _ in range(n))
    copied = f"{prose(60)}\n{prose(60)}"
    texts = [prose(120) for _ in range(30)] + [copied] * 20
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == dict(enumerate(texts[:31]))
