"""Reading a folder tree of files as a keyed object table.

Uses Spark's ``binaryFile`` source with recursive lookup: each task reads
its own files, and sizes and digests are computed next to the bytes. The
key is the file path below the tree's root, exactly as stored (paths are
not URL-encoded). Spark's file scan leaves out empty files and names
starting with ``.`` or ``_`` (hidden and metadata files), so such files
are not objects here; each file is limited to
``spark.sql.sources.binaryFile.maxLength`` bytes.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_folder_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Object table ``key, size, digest, content, modified_at`` of every file under ``root``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    # Spark reports qualified URIs (file:/..., hdfs://host/...); the key starts after the
    # root's own path part.
    marker = urlparse(root.rstrip("/") + "/").path
    start = F.locate(marker, F.col("path")) + F.lit(len(marker))
    return files.select(
        F.col("path").substr(start, F.lit(2**31 - 1)).alias("key"),
        F.col("length").alias("size"), F.sha2("content", 256).alias("digest"), "content",
        F.col("modificationTime").alias("modified_at"))
