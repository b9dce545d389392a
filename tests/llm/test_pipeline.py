"""The whole pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_clean_distinct_documents(spark, tmp_path):
    words = "river stone walks under light green paper seven quiet morning bridge over".split()
    clean = {i: " ".join(words[(i * j + j // 5) % 12] + str(i * j % 17) for j in range(1, 120)) for i in range(60)}
    shouting = {i: clean[i - 100].upper().replace(" ", "!! ") for i in range(100, 160)}
    copies = {200: clean[3], 201: clean[3].replace(" ", "\n"), 202: None, 203: ""}
    texts = clean | shouting | copies
    docs = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in clean | shouting]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(clean) <= found and not found & {*shouting, 200, 201, 203}
