"""Typed Parquet reads and writes of the ledger and its request tables.

Every read applies the table's fixed schema, so a file with a missing or
mistyped column fails at the scan instead of deep inside a job, and Catalyst
can prune columns and push filters straight into the Parquet reader.

Writes always go to a fresh folder: Parquet tables cannot be updated in
place, and overwriting a path that the same plan is reading from would
destroy its own input.  A change job therefore returns new DataFrames and
:func:`write_ledger` materialises them next to the old ledger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import LEDGER_SCHEMAS, LEDGER_TABLES, REQUEST_SCHEMAS, SEQ_SCHEMA, Ledger
from tillbook.sources.versions import LAYERS_SCHEMA, Edit, Layer, add_layer, layers_path, list_layers, read_layered, write_layers

# Per-table id high-water marks stored next to a written ledger.
HIGH_WATER_TABLE = "_high_water"


def table_path(folder: str, name: str) -> str:
    """Location of one table: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one ledger or request table under its fixed schema."""
    schema = LEDGER_SCHEMAS.get(name) or REQUEST_SCHEMAS.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_requests(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one request table; rows sharing ``seq`` are copies and count once."""
    if name not in REQUEST_SCHEMAS:
        raise KeyError(f"unknown request table {name!r}")
    return read_table(spark, folder, name)


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Scan the five ledger tables of a folder, or of a version that lists files of other folders."""
    layers = table_layers(spark, folder)
    tables = {name: read_layered(spark, LEDGER_SCHEMAS[name], layers[name]) for name in LEDGER_TABLES}
    return Ledger(**tables, folder=folder)


def table_layers(spark: SparkSession, folder: str) -> dict[str, list[Layer]]:
    """The files that make up each ledger table, and the lists of applied seqs if there are any."""
    if not table_exists(spark, layers_path(folder)):
        return {name: [Layer(table_path(folder, name))] for name in LEDGER_TABLES}
    return list_layers(map(tuple, spark.read.schema(LAYERS_SCHEMA).parquet(layers_path(folder)).collect()))


def write_version(spark: SparkSession, base: str, folder: str, edits: dict[str, Edit]) -> str:
    """Write ``edits`` of the ledger in ``base`` as a new version in ``folder``.

    Only added rows and removed keys are written; everything else stays in the files
    that ``base`` lists.  Names that are no ledger tables are lists of ``seq``.
    Id marks cover the ids of removed rows as well.
    """
    layers, marks = table_layers(spark, base), _read_high_water(spark, base)
    for name, edit in edits.items():
        schema = LEDGER_SCHEMAS.get(name, SEQ_SCHEMA)
        if name in LEDGER_TABLES and name not in marks:
            marks[name] = _top_id(read_layered(spark, schema, layers[name]))
        layers[name] = add_layer(spark, folder, name, schema, layers.get(name, []), edit)
        if name in LEDGER_TABLES and edit.added is not None:
            marks[name] = max(marks[name], _top_id(spark.read.schema(schema).parquet(layers[name][-1].rows)))
    _write_high_water(spark, folder, marks)
    write_layers(spark, folder, layers)
    return folder


def _top_id(rows: DataFrame) -> int:
    return int(rows.agg(F.max("id")).first()[0] or 0)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` (works on any Hadoop filesystem)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _read_high_water(spark: SparkSession, folder: str) -> dict[str, int]:
    path = table_path(folder, HIGH_WATER_TABLE)
    if not table_exists(spark, path):
        return {}
    return {r["table"]: int(r["high_water"]) for r in spark.read.parquet(path).collect()}


def _write_high_water(spark: SparkSession, folder: str, marks: dict[str, int]) -> None:
    write_table(spark.createDataFrame(list(marks.items()), "table string, high_water bigint").coalesce(1), folder, HIGH_WATER_TABLE)


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write one table; ``overwrite`` keeps a rerun of the same job idempotent."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_ledger(ledger: Ledger, folder: str, high_water: dict[str, int] | None = None) -> str:
    """Persist all five tables into ``folder`` and record id high-water marks.

    A mark is the largest of the given ones and the ids written, so it never falls.

    The folder must not be the one the ledger was read from.  Rows are
    clustered by their parent key inside each file so later scans filtered on
    a budget or category skip whole row groups.
    """
    cluster = {"budgets": "user_id", "categories": "budget_id", "expenses": "category_id",
               "deposits": "budget_id", "users": "id"}
    for name in LEDGER_TABLES:
        df = ledger.table(name).select(*LEDGER_SCHEMAS[name].fieldNames())
        write_table(df.sortWithinPartitions(cluster[name], "id"), folder, name)
    spark, marks = ledger.users.sparkSession, {}
    for name in LEDGER_TABLES:
        known = (ledger.high_water.get(name), (high_water or {}).get(name), _top_id(read_table(spark, folder, name)))
        marks[name] = max(int(mark or 0) for mark in known)
    _write_high_water(spark, folder, marks)
    return folder


def empty_ledger(spark: SparkSession) -> Ledger:
    """Typed empty tables, the starting point of a bulk load."""
    return Ledger(**{
        name: spark.createDataFrame([], LEDGER_SCHEMAS[name]) for name in LEDGER_TABLES
    })


def ledger_from_rows(spark: SparkSession, **rows: list[tuple]) -> Ledger:
    """Build a ledger from literal rows per table, parents first.

    Intended for small fixtures and bulk loads of seed data; large loads read
    Parquet or JDBC instead.
    """
    tables = {}
    for name in LEDGER_TABLES:
        tables[name] = spark.createDataFrame(rows.get(name, []), LEDGER_SCHEMAS[name])
    return Ledger(**tables)


def high_water_mark(ledger: Ledger, name: str) -> int:
    """Largest id handed out so far in a table; new ids start above it.

    Taken from the ledger's marks, else from marks stored with the folder it was
    read from, which cover every id written there, else from ``max(id)`` of the table.
    """
    if name in ledger.high_water:
        return int(ledger.high_water[name])
    stored = _read_high_water(ledger.users.sparkSession, ledger.folder) if ledger.folder else {}
    return stored[name] if name in stored else _top_id(ledger.table(name))
