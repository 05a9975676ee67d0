"""Splitting CSV text lines into cells with native regular expressions.

A cell is either a double-quoted field (which may hold commas, with a
doubled quote standing for one quote) followed by a comma or the end of
the line, or any run of characters other than a comma.  A comma is put in
front of the line so every cell match starts with its separator; this
keeps leading empty cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.lookup import sql_string

# Possessive, so that a long cell neither nests calls nor backtracks.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)"\z'


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def csv_cells(line: Column | str) -> Column:
    """Array of raw cell texts of a line (quotes still in place)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_CELL), 1)


def unquote_cell(cell: Column) -> Column:
    """Cell value: quotes removed and doubled quotes collapsed; empty is null."""
    inner = F.regexp_replace(F.regexp_extract(cell, _QUOTED, 1), '""', '"')
    value = F.when(cell.rlike(_QUOTED), inner).otherwise(cell)
    return F.when(cell == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def unquote_cell_sql(cell_sql: str) -> str:
    """SQL form of :func:`unquote_cell` over the SQL expression ``cell_sql``."""
    quoted = sql_string(_QUOTED)
    inner = f"regexp_replace(regexp_extract({cell_sql}, {quoted}, 1), '\"\"', '\"')"
    return f"CASE WHEN {cell_sql} = '' THEN NULL WHEN {cell_sql} RLIKE {quoted} THEN {inner} ELSE {cell_sql} END"
