"""Reading documents, and applying a Python function to every text in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

#: Rows of a batch sent back to Spark; texts come in one by one, so only results are gathered.
ROWS_OUT = 2000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def per_text(docs: DataFrame, make: Callable[[], Callable[[str], tuple]], schema: str,
             columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """One row per document: the columns but the last, then what a function makes of the last one, a text.

    ``make`` runs once in each task and returns that function. A null text is an empty one. ``schema`` names all
    columns of the result. Only the named columns are read, so others may have any name.
    """
    wanted = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                found = list(zip(*(apply(text.as_py() or "") for text in part.column(len(columns) - 1)), strict=True))
                kept = [part.column(i).cast(wanted.field(i).type) for i in range(len(columns) - 1)]
                made = [pa.array(x, wanted.field(len(kept) + i).type) for i, x in enumerate(found)]
                yield pa.RecordBatch.from_arrays([*kept, *made], schema=wanted)

    return docs.select(*(F.col(c) for c in columns)).mapInArrow(run, schema)
