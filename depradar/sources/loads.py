"""Lists of finished loads: which folders of a table count, and which columns they have.

Every attempt to write a load has a folder of its own, and the load exists once that
folder stands in the list. So rows of a stopped attempt are never read, whatever
Spark had moved into place, and running the load again gives each row once.

The list is a folder of small files. Adding a load writes one file, so writers never
get in each other's way. Now and then a summary names all loads and the files that it
covers; readers need the newest summary and the few files after it, however many loads there are.

Compaction writes many folders anew as one, and a summary in which the new folder stands for
the old ones. Those stay for readers that still use them, and are left to the storage's retention rules.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, NumericType, StringType, StructField, StructType

from depradar.session import new_run_id
from depradar.sources import fs

LIST_FOLDER = "_loads"
SUMMARISE_AFTER = 32
_ONE, _ALL = "load", "summary"


@dataclass(frozen=True)
class Part:
    """A folder with rows of one table, relative to the root of the list."""

    folder: str
    schema: StructType
    rows: int


@dataclass(frozen=True)
class Load:
    """One load, or several compacted ones, with a part for each table written."""

    ids: tuple[str, ...]
    parts: dict[str, Part]

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts.values())


def _to_json(loads: list[Load], covered: list[str]) -> str:
    """Loads share few schemas, so each schema is written once, and parts have its number."""
    schemas: list[StructType] = []
    number: dict[int, int] = {}

    def of(schema: StructType) -> int:
        if id(schema) not in number:
            if schema not in schemas:
                schemas.append(schema)
            number[id(schema)] = schemas.index(schema)
        return number[id(schema)]

    rows = [{"ids": load.ids, "parts": {t: [p.folder, of(p.schema), p.rows] for t, p in load.parts.items()}} for load in loads]
    return json.dumps({"covered": covered, "schemas": [schema.jsonValue() for schema in schemas], "loads": rows})


class LoadList:
    """The list of finished loads under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> tuple[list[Load], list[str]] | None:
        """Loads and covered files of a list file; None for one that was not written to its end."""
        try:
            found = json.loads(fs.read_text(self.spark, f"{self.root}/{LIST_FOLDER}/{name}") or "")
        except ValueError:
            return None
        schemas = [StructType.fromJson(schema) for schema in found.get("schemas", ())]

        def part(folder: str, schema: int | dict, rows: int) -> Part:
            # Older lists have the schema itself in every part.
            return Part(folder, StructType.fromJson(schema) if isinstance(schema, dict) else schemas[schema], rows)

        loads = [Load(tuple(load["ids"]), {t: part(*p) for t, p in load["parts"].items()}) for load in found["loads"]]
        return loads, found["covered"]

    def _write(self, kind: str, loads: list[Load], covered: list[str]) -> None:
        fs.create_text(self.spark, f"{self.root}/{LIST_FOLDER}/{new_run_id(kind)}.json", _to_json(loads, covered))

    def _state(self) -> tuple[list[Load], list[str], int]:
        """All loads, the files that name them, and how many files had to be read after the summary."""
        names = fs.list_files(self.spark, f"{self.root}/{LIST_FOLDER}")
        summaries = (self._read(name) for name in reversed(names) if name.startswith(_ALL))
        loads, covered = next((s for s in summaries if s), ([], []))
        known, ids = set(covered), {i for load in loads for i in load.ids}
        later = [(name, self._read(name)) for name in names if name.startswith(_ONE) and name not in known]
        for name, added in later:
            if added:
                covered.append(name)
                new = [load for load in added[0] if load.ids[0] not in ids]
                loads += new
                ids.update(i for load in new for i in load.ids)
        return loads, covered, len(later)

    def loads(self) -> list[Load]:
        """Finished loads; of several attempts at one load, the first."""
        return self._state()[0]

    def add(self, load: Load) -> Load:
        """Add a load; when its id is there already, that one stays and is returned."""
        return find(self.add_all([load]), load.ids[0])

    def add_all(self, added: list[Load]) -> list[Load]:
        """Add loads that appear at once, but for those whose id is there already; returns all loads."""
        self._write(_ONE, added, [])
        loads, covered, later = self._state()
        if later > SUMMARISE_AFTER:
            self._write(_ALL, loads, covered)
        return loads

    def replace(self, old: list[Load], new: Load) -> None:
        """Let ``new`` take the place of ``old``, unless one of them is gone by now; loads added since stay."""
        loads, covered, _ = self._state()
        present = {load.ids: load for load in loads}
        if all(present.get(load.ids) == load for load in old):
            gone = {load.ids for load in old[1:]}
            self._write(_ALL, [new if load.ids == old[0].ids else load for load in loads if load.ids not in gone], covered)

    def write_parts(self, df: DataFrame, table: str, split_by: str, fmt: str = "parquet", done: Iterable[str] = (), **options: str) -> dict[str, Part]:
        """Write ``df`` with one folder for each value of ``split_by`` in one job; returns the part of each value.

        Values in ``done`` are left out. The rows of a value are brought together first, so that it has one
        file, or several if it is large. Folders are named by a hash of the value.
        """
        folder = f"{table}/{new_run_id('attempt')}".lstrip("/")
        name = F.md5(F.col(split_by))
        found = {r[0]: r for r in df.groupBy(split_by).agg(F.count("*").alias("rows"), name.alias("name")).collect()}
        written = found.keys() & set(done)
        if written == found.keys():
            return {}
        rows = df.filter(~F.col(split_by).isin(list(written))) if written else df
        # Tasks move their own files into place. A part counts once it is listed, so nobody sees them early.
        placed = {"mapreduce.fileoutputcommitter.algorithm.version": "2", **options}
        rows.withColumn("_part", name).hint("rebalance", "_part").write.format(fmt).options(**placed).partitionBy("_part").save(f"{self.root}/{folder}")
        return {value: Part(f"{folder}/_part={r['name']}", df.schema, r["rows"]) for value, r in found.items() if value not in written}

    def write_part(self, df: DataFrame, table: str, fmt: str = "parquet", **options: str) -> Part:
        """Write ``df`` to a folder of its own for ``table``; it is read once a load with it is added."""
        folder = f"{table}/{new_run_id('attempt')}".lstrip("/")
        counted = Observation("rows_written")
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(fmt).options(**options).save(f"{self.root}/{folder}")
        return Part(folder, df.schema, int(counted.get["rows"]))

    def folders(self, table: str, loads: list[Load] | None = None) -> list[str]:
        """Full paths of all finished parts of ``table``."""
        return [f"{self.root}/{load.parts[table].folder}" for load in (self.loads() if loads is None else loads) if table in load.parts]


def append_load(df: DataFrame, root: str, load_id: str) -> Load:
    """Append ``df`` to the Parquet table at ``root`` as the load ``load_id``; a finished one is kept as it is."""
    loads = LoadList(df.sparkSession, root)
    return find(loads.loads(), load_id) or loads.add(Load((load_id,), {"": loads.write_part(df, "")}))


def read_loads(spark: SparkSession, root: str) -> DataFrame:
    """All rows that :func:`append_load` added to the table at ``root``."""
    listed = LoadList(spark, root)
    loads = listed.loads()
    if not loads:
        raise FileNotFoundError(f"no finished load at {root}")
    return spark.read.schema(merged_schema([load.parts[""].schema for load in loads])).parquet(*listed.folders("", loads))


def newest_of_like_size(loads: list[Load]) -> list[Load]:
    """The newest loads worth rewriting as one: back to the first that is larger than all after it.

    Compacting these each time rewrites a row only when its load has at least doubled, so the
    work per row and the number of loads left both grow with the logarithm of the table.
    """
    total = 0
    for i in range(len(loads) - 1, -1, -1):
        if total and loads[i].rows > total:
            return loads[i + 1 :]
        total += loads[i].rows
    return loads


def find(loads: list[Load], load_id: str) -> Load | None:
    """The load with this id, compacted or not."""
    return next((load for load in loads if load_id in load.ids), None)


def merged_type(a: DataType, b: DataType) -> DataType:
    """A type that JSON values of both types can be read with: numbers widen, others become text."""
    if a == b:
        return a
    if isinstance(a, StructType) and isinstance(b, StructType):
        return merged_schema([a, b])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merged_type(a.elementType, b.elementType))
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        whole = all(t.typeName() in ("byte", "short", "integer", "long") for t in (a, b))
        return LongType() if whole else DoubleType()
    return StringType()


def merged_schema(schemas: list[StructType]) -> StructType:
    """All columns of the schemas, in order of first appearance."""
    columns: dict[str, DataType] = {}
    for schema in {id(schema): schema for schema in schemas}.values():
        for f in schema:
            columns[f.name] = merged_type(columns[f.name], f.dataType) if f.name in columns else f.dataType
    return StructType([StructField(name, kind) for name, kind in columns.items()])
