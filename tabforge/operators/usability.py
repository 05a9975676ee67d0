"""Whether a row can be used for training or scoring, and why not.

A row is blocked by the first column, in scoring-schema order, that is
null, or (for a dictionary column) has no code, or (for an indexed
column) lies outside the training vocabulary.  The ignored columns never
block.  Everything is one native expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.lookup import code_lookup, in_list, sql_name, sql_string
from tabforge.spec import TableSpec

NULL = "null"
UNKNOWN_CODE = "unknown_code"
UNSEEN = "unseen_category"


def blocking(
    spec: TableSpec,
    codes: dict[str, dict[str, int]],
    labels: dict[str, list[str]] | None = None,
) -> Column:
    """``struct(column, reason)`` of the first blocking column, or null.

    Without ``labels`` the indexed columns are checked for nulls only.  The
    check is one SQL expression, so building it costs one call into the
    JVM whatever the size of the dictionaries and vocabularies; the
    optimizer turns each long value list into a hash set.
    """
    checks = []
    for name, _ in spec.scoring_columns:
        if name in spec.ignored:
            continue
        col = sql_name(name)
        whens = [f"WHEN {col} IS NULL THEN '{NULL}'"]
        if name in spec.dictionary:
            whens.append(f"WHEN NOT {in_list(col, codes.get(name, {}))} THEN '{UNKNOWN_CODE}'")
        elif name in spec.indexed and labels is not None:
            whens.append(f"WHEN NOT {in_list(col, labels.get(name, []))} THEN '{UNSEEN}'")
        reason = "CASE " + " ".join(whens) + " END"
        checks.append(f"CASE WHEN {reason} IS NOT NULL THEN named_struct('column', {sql_string(name)}, 'reason', {reason}) END")
    return F.expr("coalesce(" + ", ".join(checks) + ")")


def label_col(spec: TableSpec, codes: dict[str, dict[str, int]]) -> Column:
    """The target's code as an INT label; null for any other text."""
    return code_lookup(F.col(spec.target), codes.get(spec.target, {}))
