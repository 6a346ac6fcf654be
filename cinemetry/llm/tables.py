"""Reading the corpus tables and running Arrow functions over chosen columns."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, embeddings, ...) of a folder."""
    return spark.read.parquet(table_path(folder, name))


def map_texts(docs: DataFrame, columns: dict[str, str],
              function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Run an Arrow batch function over the named columns only.

    ``columns`` maps the name the function expects to the column of ``docs``, so
    further columns, whatever their names, neither travel to Python nor clash.
    """
    picked = docs.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
    return picked.mapInArrow(function, schema)


def tokenizer_path(name: str, given: str | None = None) -> str:
    """The given tokenizer file, or the named one of the folder in TOKENIZER_DIR."""
    return given or os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_measures(measure: Callable[[list[str]], pa.StructArray], schema: str, chars: int) -> Callable:
    """A column function that measures texts in groups of about ``chars`` characters.

    A null text is treated as an empty one. A text longer than that forms a group
    by itself, so memory follows the longest text, not the size of a batch.
    """

    def apply(texts: pa.Array) -> pa.Array:
        out, group, size = [], [], 0
        for text in texts:
            group.append(text.as_py() or "")
            size += len(group[-1])
            if size >= chars:
                out.append(measure(group))
                group, size = [], 0
        if group or not out:
            out.append(measure(group))
        return pa.concat_arrays(out)

    return F.arrow_udf(apply, schema)
