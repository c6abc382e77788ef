"""Character-level views of text columns.

Text is split into Unicode code points as stored: no trimming, case folding or
normalization, so blanks, tabs, newlines and combining marks are characters of
their own and an emoji is one character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def char_positions(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, pos, ch)``: one row per code point with its 0-based offset.

    Null and empty texts give no rows.
    """
    chars = F.split(F.col(text_col), "", -1)
    return (df.filter(F.length(text_col) > 0)
            .select(id_col, F.posexplode(chars).alias("pos", "ch"))
            .select(id_col, F.col("pos").cast("int"), "ch"))


def char_index(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, ch, positions)``: per text and character, its offsets in ascending order.

    Each group is one character of one text, so its size is bounded by the
    text's length.
    """
    pos = char_positions(df, id_col, text_col)
    return pos.groupBy(id_col, "ch").agg(F.array_sort(F.collect_list("pos")).alias("positions"))
