"""Daily merge of pair counts: re-applied batches add nothing; any grouping gives one table."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from castgraph.operators import cooc, extract
from castgraph.streaming import incremental

NAMES = ["Ana", "Bo", "Cy"]
DAY1 = datetime.datetime(2026, 1, 1, 23, 59, 59, tzinfo=datetime.timezone.utc)
DAY2 = datetime.datetime(2026, 1, 2, 0, 0, 0, tzinfo=datetime.timezone.utc)

# Made-up lines; line 2 is delivered twice, line 4 is null.
ROWS = [
    (1, "a.txt", 1, "Ana met Bo", DAY1),
    (2, "a.txt", 2, "Bo and Cy and Ana", DAY1),
    (2, "a.txt", 2, "Bo and Cy and Ana", DAY1),
    (3, "b.txt", 1, "Cy saw Bo\r", DAY2),
    (4, "b.txt", 2, None, DAY2),
]


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, loaded_at TIMESTAMP")


def counts(df):
    return sorted((r.src, r.dst, r.cnt) for r in df.collect())


def test_merge_daily_equals_counting_all_lines(spark):
    novel = frame(spark, ROWS)
    table = incremental.PairTable(spark, tempfile.mkdtemp(prefix="castgraph-merge-"))
    merged = incremental.merge_daily(novel, NAMES, table)
    assert table.version == 2
    whole = cooc.pair_counts(extract.line_names(novel, NAMES), "names")
    assert counts(merged) == counts(whole)
    assert ("Bo", "Cy", 2) in counts(merged)


def test_reapplied_batch_changes_nothing(spark):
    novel = frame(spark, ROWS)
    table = incremental.PairTable(spark, os.path.join(tempfile.mkdtemp(), "t"))
    day = DAY1.date()
    table.apply(incremental.day_batch(novel, day), NAMES, day, day)
    once = counts(table.pairs())
    table.apply(incremental.day_batch(novel, day), NAMES, day, day)
    assert counts(table.pairs()) == once


def test_reopened_table_goes_on(spark):
    novel = frame(spark, ROWS)
    root = os.path.join(tempfile.mkdtemp(), "t")
    first, second = DAY1.date(), DAY2.date()
    incremental.PairTable(spark, root).apply(incremental.day_batch(novel, first), NAMES, first, first)
    again = incremental.PairTable(spark, root)
    assert again.version == 1
    again.apply(incremental.day_batch(novel, second), NAMES, second, second)
    whole = cooc.pair_counts(extract.line_names(novel, NAMES), "names")
    assert counts(incremental.PairTable(spark, root).pairs()) == counts(whole)


def test_batch_that_broke_off_can_be_applied_again(spark, monkeypatch):
    novel = frame(spark, ROWS)
    root = os.path.join(tempfile.mkdtemp(), "t")

    def broken(*_):
        raise RuntimeError("stopped between the two writes")

    with monkeypatch.context() as m:
        m.setattr(incremental.cooc, "pair_counts", broken)
        with pytest.raises(RuntimeError):
            incremental.PairTable(spark, root).apply(novel, NAMES, DAY1.date(), DAY2.date())
    table = incremental.PairTable(spark, root)
    assert table.version == 0 and table.applied().count() == 0
    table.apply(novel, NAMES, DAY1.date(), DAY2.date())
    assert counts(table.pairs()) == counts(cooc.pair_counts(extract.line_names(novel, NAMES), "names"))


def test_folded_versions_give_the_same_counts(spark, monkeypatch):
    monkeypatch.setattr(incremental, "FOLD", 1)
    novel = frame(spark, ROWS)
    merged = incremental.merge_daily(novel, NAMES, incremental.PairTable(spark, os.path.join(tempfile.mkdtemp(), "t")))
    assert counts(merged) == counts(cooc.pair_counts(extract.line_names(novel, NAMES), "names"))


def test_withdrawn_document_leaves_and_comes_back(spark):
    novel = frame(spark, ROWS)
    table = incremental.PairTable(spark, os.path.join(tempfile.mkdtemp(), "t"))
    before = counts(incremental.merge_daily(novel, NAMES, table))
    assert incremental.largest_document(novel) == "a"
    for _ in range(2):
        table.withdraw("a")
        assert counts(table.pairs()) == [("Bo", "Cy", 1), ("Cy", "Bo", 1)]
    assert counts(incremental.merge_daily(novel, NAMES, table)) == before


def test_one_batch_for_both_days_gives_the_same_table(spark):
    novel = frame(spark, ROWS)
    daily = incremental.merge_daily(
        novel, NAMES, incremental.PairTable(spark, tempfile.mkdtemp(prefix="castgraph-merge-")))
    table = incremental.PairTable(spark, tempfile.mkdtemp(prefix="castgraph-merge-"))
    table.apply(novel, NAMES, DAY1.date(), DAY2.date())
    assert counts(table.pairs()) == counts(daily)
