"""Ledger versions that share files.

A change touches few rows of few tables, so its result is stored as a new version: a
folder with the rows it adds, the keys whose earlier rows go, and a list that says
which files make up each table, those of earlier versions included.  Tables that a
change leaves alone are not written at all.  A version needs the folders that it
lists; :func:`~tillbook.sources.write_ledger` makes a copy that stands alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS_TABLE = "_layers"
LAYERS_SCHEMA = "table string, place int, rows string, removed string, key string"
# A table of more layers is written whole, so that reading it stays cheap.
MOST_LAYERS = 24


@dataclass(frozen=True)
class Edit:
    """What a change does to one table.

    ``removed`` has one column, named like the column of the table that it matches: all
    rows present before the change that hold one of its values go.  ``added`` rows
    come afterwards, so a changed row is both removed and added.  A change that removes
    a large part of a table asks for it to be written ``whole``.
    """

    added: DataFrame | None = None
    removed: DataFrame | None = None
    whole: bool = False

    def apply(self, rows: DataFrame) -> DataFrame:
        columns = rows.columns
        if self.removed is not None:
            rows = rows.join(self.removed.distinct(), self.removed.columns[0], "left_anti").select(*columns)
        return rows if self.added is None else rows.unionByName(self.added.select(*columns))


@dataclass(frozen=True)
class Layer:
    """Files of one change to a table: added rows, and values of ``key`` whose earlier rows go."""

    rows: str | None
    removed: str | None = None
    key: str | None = None


def layers_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{LAYERS_TABLE}.parquet"


def list_layers(listed: Iterable[tuple[str, int, str | None, str | None, str | None]]) -> dict[str, list[Layer]]:
    found: dict[str, list[Layer]] = {}
    for table, _, rows, removed, key in sorted(listed, key=lambda r: (r[0], r[1])):
        found.setdefault(table, []).append(Layer(rows, removed, key))
    return found


def write_layers(spark: SparkSession, folder: str, layers: dict[str, list[Layer]]) -> None:
    listed = [(table, place, layer.rows, layer.removed, layer.key)
              for table, found in layers.items() for place, layer in enumerate(found)]
    spark.createDataFrame(listed, LAYERS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(layers_path(folder))


def read_layered(spark: SparkSession, schema: T.StructType, layers: list[Layer]) -> DataFrame:
    """The rows that ``layers`` leave, oldest layer first; an empty table without layers."""
    rows = None
    for layer in layers:
        removed = spark.read.schema(T.StructType([schema[layer.key]])).parquet(layer.removed) if layer.removed else None
        added = spark.read.schema(schema).parquet(layer.rows) if layer.rows else None
        rows = added if rows is None else Edit(added, removed).apply(rows)
    return spark.createDataFrame([], schema) if rows is None else rows


def add_layer(spark: SparkSession, folder: str, table: str, schema: T.StructType, layers: list[Layer], edit: Edit) -> list[Layer]:
    """Write ``edit`` of ``table`` below ``folder``; return the table's layers with it."""
    if edit.whole or len(layers) >= MOST_LAYERS:
        path = f"{folder.rstrip('/')}/{table}.parquet"
        edit.apply(read_layered(spark, schema, layers)).write.mode("overwrite").parquet(path)
        return [Layer(path)]
    paths: dict[str, str | None] = {"added": None, "removed": None}
    for kind in paths:
        rows = getattr(edit, kind)
        if rows is not None:
            paths[kind] = f"{folder.rstrip('/')}/{table}_{kind}.parquet"
            (rows.select(*schema.names) if kind == "added" else rows.distinct()).write.mode("overwrite").parquet(paths[kind])
    key = edit.removed.columns[0] if edit.removed is not None else None
    return [*layers, Layer(paths["added"], paths["removed"], key)]
