"""Files of bytes in any store that Spark writes to.

Spark's text writer copies the bytes of a string as they are and commits its
files as a whole, also after lost or repeated tasks. It ends every row with a
separator, here a zero byte; formats written this way end their blocks with
one, so files hold exactly the blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blocks(df: DataFrame, block: str, path: str, most: int) -> None:
    """Writes the binary column ``block``, whose values end with a zero byte, one after another.

    Every partition begins a file, and another one after ``most`` blocks:
    files are read back as single values, which may have two gigabytes.
    """
    last = F.octet_length(block)
    text = F.col(block).substr(F.lit(1), last - 1).cast("string").alias("value")
    df.select(text).write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", most).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``content`` of every file under ``path``; parts are numbered in the order in which they were written."""
    partition, file = (F.regexp_extract("path", found, 1).cast("long") for found in (r"part-(\d+)", r"-c(\d+)[.\w]*$"))
    part = (F.shiftleft(partition, 24) + file).alias("part")
    return spark.read.format("binaryFile").load(path).where("length > 0").select(part, "content")
