"""Bronze layer: append-only JSON-lines loads under ``dataset/table/``.

Each load is written once, next to earlier ones, and stands in the table's list
of loads (:mod:`depradar.sources.loads`) with its columns. Readers take
listed loads only, so a load that stopped halfway and was run again gives each row
once. Readers ignore unknown fields and read plain and gzip files.

A table that only other loaders have written has no list. All its files are
read then, and load ids come from folders named ``load_id=<id>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depradar.sources.loads import Load, LoadList, find, merged_schema

LOAD_ID = "load_id"
ROW_ID = "_dlt_id"
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_FILES = {"pathGlobFilter": "*.json*"}


def table_dir(dataset_root: str, table: str) -> str:
    return f"{dataset_root.rstrip('/')}/{table}"


def load_id_from_path() -> Column:
    """The load id as exact text from the file's folder name (partition discovery would
    guess a numeric type for ids such as '1767122564.676781')."""
    return F.regexp_extract(F.col("_metadata.file_path"), f"{LOAD_ID}=([^/]+)", 1)


def bronze_load(spark: SparkSession, dataset_root: str, table: str, load_id: str) -> Load | None:
    """The finished load of ``table`` with this id, if there is one."""
    return find(LoadList(spark, table_dir(dataset_root, table)).loads(), load_id)


def write_bronze_load(df: DataFrame, dataset_root: str, table: str, load_id: str, compression: str = "gzip") -> Load:
    """Append ``df`` as one JSON-lines load of ``table``, with ``load_id`` in every row.

    A finished load is refused; one that a stopped job left unfinished is written
    anew. Timestamps are written as ISO-8601 text with an offset.
    """
    spark = df.sparkSession
    if bronze_load(spark, dataset_root, table, load_id):
        raise FileExistsError(f"load {load_id} of {table} is already written")
    loads = LoadList(spark, table_dir(dataset_root, table))
    part = loads.write_part(df.withColumn(LOAD_ID, F.lit(load_id)), "", "json", compression=compression, **_TIMES)
    return loads.add(Load((load_id,), {"": part}))


def write_bronze_loads(df: DataFrame, dataset_root: str, table: str, load_column: str) -> None:
    """Append the rows of each value of ``load_column`` (text, never NULL) as a load of its own, all in one job.

    Loads that are finished already are left as they are.
    """
    loads = LoadList(df.sparkSession, table_dir(dataset_root, table))
    done = [load_id for load in loads.loads() for load_id in load.ids]
    rows = df.withColumn(LOAD_ID, F.col(load_column))
    parts = loads.write_parts(rows, "", LOAD_ID, "json", done, compression="gzip", **_TIMES)
    if parts:
        loads.add_all([Load((load_id,), {"": part}) for load_id, part in sorted(parts.items())])


def _with_load_id(schema: StructType | str) -> StructType:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*(f for f in schema if f.name != LOAD_ID), StructField(LOAD_ID, StringType())])


def _read_loads(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    schema = _with_load_id(schema)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**_FILES, **_TIMES).json(paths)


def read_bronze(spark: SparkSession, dataset_root: str, table: str, schema: StructType | str) -> DataFrame:
    """Every load of ``table`` with a fixed schema, and ``load_id``."""
    root = table_dir(dataset_root, table)
    folders = LoadList(spark, root).folders("")
    if folders:
        return _read_loads(spark, folders, schema)
    return spark.read.schema(schema).options(**_FILES).json(root).withColumn(LOAD_ID, load_id_from_path())


def read_bronze_load(
    spark: SparkSession, dataset_root: str, table: str, load_id: str, schema: StructType | str
) -> DataFrame:
    """One finished load of ``table``, read back with a fixed schema."""
    found = bronze_load(spark, dataset_root, table, load_id)
    if found is None:
        raise FileNotFoundError(f"no finished load {load_id} of {table}")
    folders = LoadList(spark, table_dir(dataset_root, table)).folders("", [found])
    return _read_loads(spark, folders, schema).filter(F.col(LOAD_ID) == load_id)


def read_bronze_evolving(spark: SparkSession, dataset_root: str, table: str) -> DataFrame:
    """Every load of ``table`` with the union of their columns; columns a load lacks are NULL.

    Columns come from the list of loads, so no data is read to find them. Only for
    tables without a list are they inferred from all files.
    """
    root = table_dir(dataset_root, table)
    listed = LoadList(spark, root)
    loads = listed.loads()
    if loads:
        return _read_loads(spark, listed.folders("", loads), merged_schema([load.parts[""].schema for load in loads]))
    return spark.read.options(**_FILES, samplingRatio="1.0").json(root).withColumn(LOAD_ID, load_id_from_path())


def compact_bronze_loads(spark: SparkSession, dataset_root: str, table: str, row_id: str = ROW_ID) -> DataFrame:
    """Rewrite all loads of ``table`` into few large files, and return its rows.

    Rows with equal ``row_id`` are copies from a file landed twice, and one stays; rows without
    one all stay. Readers see the old files or the new ones: the list of loads changes once,
    after all is written. Loads that are appended meanwhile are kept beside the compacted ones.
    """
    listed = LoadList(spark, table_dir(dataset_root, table))
    loads = listed.loads()
    if len(loads) > 1 or any(len(load.ids) == 1 for load in loads):
        rows = read_bronze_evolving(spark, dataset_root, table)
        # Rows without an id get one each, so they are neither copies nor gathered in one task.
        own = F.coalesce(F.concat(F.lit("="), F.col(row_id)), F.expr("uuid()"))
        once = rows.withColumn("_row", own).dropDuplicates(["_row"]).drop("_row")
        part = listed.write_part(once, "", "json", compression="gzip", **_TIMES)
        listed.replace(loads, Load(tuple(i for load in loads for i in load.ids), {"": part}))
    return read_bronze_evolving(spark, dataset_root, table)


def merge_bronze_loads(loads: list[DataFrame]) -> DataFrame:
    """Union loads by column name; columns a load lacks are NULL (later loads may add columns).

    Columns keep the order in which they first appear, earliest load first.
    """
    if not loads:
        raise ValueError("no loads to merge")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loads)
