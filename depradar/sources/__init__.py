"""Reading and writing tables: named tables, bronze JSON-lines loads, silver and gold storage."""

from depradar.sources.bronze import (
    compact_bronze_loads,
    merge_bronze_loads,
    read_bronze,
    read_bronze_evolving,
    read_bronze_load,
    write_bronze_load,
    write_bronze_loads,
)
from depradar.sources.storage import (
    append_sorted,
    read_current,
    replace_table,
)
from depradar.sources.tables import read_table

__all__ = [
    "append_sorted",
    "compact_bronze_loads",
    "merge_bronze_loads",
    "read_bronze",
    "read_bronze_evolving",
    "read_bronze_load",
    "read_current",
    "read_table",
    "replace_table",
    "write_bronze_load",
    "write_bronze_loads",
]
