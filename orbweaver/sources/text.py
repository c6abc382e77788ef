"""Plain text in and out: one row per line, no header, no quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Separates lines that may hold a line feed themselves.
LONG_SEPARATOR = "\x1e\n"


def scan_lines(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """Read a text file or a folder of them as one row per line, ``(value)``.

    Lines end at ``separator``; a line keeps any other character, so empty lines,
    repeated lines and long lines of arbitrary Unicode come back as written.
    """
    return spark.read.option("lineSep", separator).text(path)


def write_lines(df: DataFrame, path: str, line: Column | str, mode: str = "errorifexists",
                separator: str = "\n") -> None:
    """Write one UTF-8 text line per row of ``df`` to a new folder ``path``.

    ``line`` is the rendered text of a row. The default mode refuses to write
    into an existing folder, so a job never mixes its output with older files.
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).option("lineSep", separator).text(path)
