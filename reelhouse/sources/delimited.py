"""Tab-separated text files: a manifest, and a reader that sets bad lines aside.

Files are read in place (any Hadoop URI) as lines of text, so a large file is split
across tasks.  A line's fields are counted on the raw line: which lines are bad does
not depend on the columns that a query reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import missing_to_null
from reelhouse.sources.deliveries import without_trailing_cr


def source_manifest_files(spark: SparkSession, root: str, glob: str = "*.tsv") -> DataFrame:
    """One row per non-empty file under ``root`` whose name matches ``glob``:
    ``path, file_name, bytes, lines``.  Raises when no file matches.

    The files are scanned in parallel as text; file names and sizes come from
    the scan's file metadata, so nothing is listed on the driver.
    """
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(root)
    manifest = lines.groupBy(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("bytes"),
    ).agg(F.count("*").alias("lines"))
    if manifest.limit(1).count() == 0:
        raise FileNotFoundError(f"no file under {root} matches {glob!r}")
    return manifest


def read_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The lines after the header of every file under ``path``, as column ``line``.

    A line ends at a line feed; one carriage return before it is dropped.  Every
    file with any line must start with ``header``, or the read fails.
    """
    text = spark.read.text(path, lineSep="\n").select(
        without_trailing_cr(F.col("value")).alias("line"), F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") == 0).alias("leads"))
    # The block at a file's start is read in one go, so its smallest row number is the first line.
    numbered = text.withColumn("row", F.monotonically_increasing_id())
    files = numbered.groupBy("file").agg(
        F.min_by("line", F.when(F.col("leads"), F.col("row"))).alias("first"),
        F.count_if(F.col("line") == header).alias("headers"))
    found = files.agg(
        F.min(F.when(F.col("first") != header, F.struct("file", "first"))).alias("wrong"),
        F.coalesce(F.sum(F.col("headers") - 1), F.lit(0)).alias("again")).first()
    if found["wrong"]:
        raise ValueError(f"{found['wrong']['file']} starts with {found['wrong']['first']!r} instead of {header!r}")
    # A later line that reads like the header is data.
    return text.select("line").where(F.col("line") != header).union(
        spark.range(found["again"]).select(F.lit(header)))


def read_table_file(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of a tab-separated file, all strings, and ``bad_line``.

    Double quotes are ordinary characters.  A field that is exactly the missing
    marker or empty is NULL.  A line whose number of fields differs from the
    header's stands in ``bad_line``, with NULL in all columns; ``bad_line`` is
    NULL for good lines.
    """
    fields = F.split("line", "\t", -1)
    good = F.size(fields) == len(columns)
    return read_lines(spark, path, "\t".join(columns)).select(
        *[F.when(good, missing_to_null(fields[i])).alias(c) for i, c in enumerate(columns)],
        F.when(~good, F.col("line")).alias("bad_line"))
