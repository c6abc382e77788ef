"""Array operators: cutting a vector into consecutive fixed-width chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_array(df: DataFrame, id_col: str, array_col: str, width: int) -> DataFrame:
    """``(id, chunk_no, chunk)``: consecutive groups of ``width`` elements; the last may be short.

    Null elements stay in place. Null or empty arrays give no rows.
    Concatenating a row's chunks in ``chunk_no`` order gives the array back.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    arr = F.col(array_col)
    n_chunks = F.floor((F.size(arr) + (width - 1)) / width).cast("int")
    starts = F.sequence(F.lit(0), n_chunks - 1)
    chunks = F.transform(starts, lambda i: F.slice(arr, i * width + 1, width))
    return (df.filter(F.size(arr) > 0)
            .select(id_col, F.posexplode(chunks).alias("chunk_no", "chunk"))
            .select(id_col, F.col("chunk_no").cast("int"), "chunk"))
