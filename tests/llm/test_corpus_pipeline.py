"""The stages keep clean documents, once each, and pack what is left."""

import random

import numpy as np

import corpus_pipeline


def test_stages_in_order(spark, tmp_path):
    draw = random.Random(4)
    pool = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randrange(2, 8))) for _ in range(900)]

    def prose(n):
        return "\n".join(" ".join(draw.choices(pool, k=12)).capitalize() + "." for _ in range(n))

    clean = [prose(8) for _ in range(40)]
    passage = " ".join(draw.choices(pool, k=20))
    # Made up for the test: junk, copies, a leaked passage and an address.
    junk = [" | ".join(w.upper() + "&&&" for w in prose(6).split()) for _ in range(20)]
    texts = [*clean, *junk, clean[0], clean[1] + " more", clean[2] + " " + passage, clean[3][:-1] + " a1@mail.example.com", None, ""]
    docs = spark.createDataFrame([(i, t, "en", i, "x", True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_chars int, component_id string, kept boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(range(40)) - set(rows) == set() and not set(rows) & {*range(40, 60), 60, 64, 65}
    assert all(rows[i].text == clean[i] and rows[i].n_chars == len(clean[i]) for i in range(4, 40))
    assert all("@" not in r.text for r in rows.values())
    packed = corpus_pipeline.pack_sequences(spark, kept, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} == set(rows) and all(len(np.frombuffer(p["ids"], "<u4")) == p.length for p in packed)
