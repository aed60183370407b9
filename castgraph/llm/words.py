"""Texts as the corpus operators read them: Arrow batches of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castgraph.session import ship_package


def map_texts(docs: DataFrame, carry: Sequence[str], schema: str,
              work: Callable[[list[bytes]], dict[str, pa.Array]]) -> DataFrame:
    """Apply work to the texts of every Arrow batch; carried columns pass through.

    Texts arrive as UTF-8 bytes, null as the empty text.  work returns the new
    columns, named and typed as schema says.
    """
    ship_package(docs.sparkSession)
    carried = docs.select(*carry).schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = work(batch.column(len(carried)).to_pylist())
            columns = [batch.column(i) for i in range(len(carried))] + list(new.values())
            yield pa.RecordBatch.from_arrays(columns, names=[*carry, *new])

    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("__text")
    return docs.select(*carry, raw).mapInArrow(run, StructType(carried + StructType.fromDDL(schema).fields))
