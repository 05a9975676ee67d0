"""Column expressions.  Every function returns a native Spark ``Column``, so
the work stays inside whole-stage code generation with no Python worker."""

from tabforge.functions.lookup import code_lookup, map_literal, strict_int
from tabforge.functions.hashing import unit_hash, keyed_split_col
from tabforge.functions.csvtext import csv_cells, unquote_cell, strip_one_cr

__all__ = [
    "code_lookup",
    "map_literal",
    "strict_int",
    "unit_hash",
    "keyed_split_col",
    "csv_cells",
    "unquote_cell",
    "strip_one_cr",
]
