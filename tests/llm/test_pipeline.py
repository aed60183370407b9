"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, tmp_path):
    # The texts and the insult are made up for the test.
    clean = [f"document {i} tells of {i * 7} ships, {i * 13} harbours and the {i} winds between them" for i in range(60)]
    rows = [(i, t, "ab"[i % 2], 1) for i, t in enumerate(clean)]
    rows += [(100 + i, clean[i] + " ", "a", 2) for i in range(5)] + [(None, None, None, 3), (0, clean[0], "a", 1)]
    rows += [(200 + i, f"you are vile number {i} of {i * 3}", "b", 4) for i in range(60)]
    columns = "doc_id bigint, text string, source string, score int"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 0) for i in range(60)] + [(200 + i, 1) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), columns)
        seen[name] = [r["doc_id"] for r in docs.collect()]
    assert not any(i is not None and i >= 200 for i in seen["toxicity"]) and len(seen["toxicity"]) == 67
    assert len(seen["exact_dedup"]) == 61
    assert set(seen["near_dedup"]) <= set(seen["exact_dedup"])
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.where("not restored").count() == 0 and tokens.count() > 0
