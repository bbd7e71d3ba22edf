"""Request tables read as streams of posts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import REQUEST_SCHEMAS
from tillbook.session import local_path
from tillbook.sources.parquet import table_path


def stream_path(folder: str, name: str) -> str:
    """Path a file stream can watch for one request table.

    A table stored as a folder of Parquet files is watched as that folder.  A
    table stored as a single file is matched through a one-file glob, since
    the file source watches folders.
    """
    path = table_path(folder, name)
    if folder.startswith(("/", "file:")) and os.path.isfile(local_path(path)):
        head, tail = path[: -len(".parquet")], ".parquet"
        return f"{head[:-1]}[{head[-1]}]{tail}"
    return path


def read_post_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of request table ``name`` under its fixed schema."""
    reader = spark.readStream.schema(REQUEST_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, name))
