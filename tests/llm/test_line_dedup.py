"""Lines made from one template, of which there may be any number."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from castgraph.llm import line_dedup


def test_lines_of_a_template_do_not_meet_in_one_group():
    # Made-up lines that differ in one word.
    texts = [f"Order {i} has been shipped today" for i in range(3000)]
    order = pa.array(range(len(texts)), pa.int64())
    lines = pa.array([line_dedup._hash(t.encode()) for t in texts])
    batch = pa.RecordBatch.from_arrays([order, order, lines, pa.array(texts)], names=["doc_id", "line_no", "line", "text"])
    (sent,) = line_dedup._spread(64)(iter([batch]))
    sizes = np.bincount(sent.column(0).to_numpy())
    assert sizes.sum() == 7 * len(texts) and sizes.max() < 2 * sizes.mean()


def test_all_but_the_first_line_of_a_template_go(spark):
    rows = [(i, f"Order {i * 7} has been shipped today\nnothing like {i} it") for i in range(400, 0, -1)]
    rows += [(0, "Order has been shipped today"), (401, "Order has been shipped today now")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 30)
    try:
        found = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()}
    finally:
        spark.conf.set(size, before)
    assert found == {0: []} | {i: [0] for i in range(1, 402)}
