"""Shared pieces of the DuckDB SQL that states what the staff jobs return.

The SQL runs over the input tables registered as views under their own
names.  It is an independent statement of each job's result, written
without Spark, and the tests compare the jobs with it.  Column lists are
built from the table specification so both sides use the same roles.
"""

from __future__ import annotations

from tabforge.spec import ATTRITION

SPEC = ATTRITION
INT_FEATURES = SPEC.int_features
DICT_COLS = list(SPEC.dictionary)
INDEXED = list(SPEC.indexed)


def split_expr(key_sql: str) -> str:
    """The keyed split of a key expression, in DuckDB."""
    return (
        f"CASE WHEN ('0x' || substr(md5('42:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8 "
        "THEN 'train' ELSE 'valid' END"
    )


def _code_joins(alias: str) -> str:
    joins = [
        f"LEFT JOIN code_maps cm_{c} ON cm_{c}.map_name = '{c}' AND cm_{c}.source_value = {alias}.{c}"
        for c in [SPEC.target, *DICT_COLS]
    ]
    return "\n  ".join(joins)


def _code_selects() -> str:
    return ", ".join([f"cm_{SPEC.target}.code AS label"] + [f"cm_{c}.code AS {c}_code" for c in DICT_COLS])


USABLE = " AND ".join(
    ["label IS NOT NULL"]
    + [f"{c} IS NOT NULL" for c in INT_FEATURES]
    + [f"{c}_code IS NOT NULL" for c in DICT_COLS]
    + [f"{c} IS NOT NULL" for c in INDEXED]
)

_VOCAB_UNION = "\n      UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS category FROM usable WHERE split = 'train'" for c in INDEXED
)

# CTEs: recs (distinct records), lab (label, split, codes), usable, vocab.
STAFF_CTES = f"""
recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM staff_attrition) WHERE rn_ = 1),
lab AS (
  SELECT r.*, {_code_selects()}, {split_expr('r.record_id')} AS split
  FROM recs r
  {_code_joins('r')}
),
usable AS (SELECT * FROM lab WHERE {USABLE}),
vocab AS (
  SELECT column_name, category, n_records,
         (row_number() OVER (PARTITION BY column_name ORDER BY n_records DESC, category) - 1)::DOUBLE AS idx
  FROM (SELECT column_name, category, count(*) AS n_records FROM (
      {_VOCAB_UNION}
  ) GROUP BY column_name, category)
)"""


def staff_sql(select: str) -> str:
    return f"WITH {STAFF_CTES}\n{select}"


def _blocking_case(alias: str) -> tuple[str, str]:
    """``(column, reason)`` CASE expressions of the first blocking column of a row."""
    col_cases, reason_cases = [], []
    for name, kind in SPEC.scoring_columns:
        if name in SPEC.ignored:
            continue
        ref = f"{alias}.{name}"
        col_cases.append(f"WHEN {ref} IS NULL THEN '{name}'")
        reason_cases.append(f"WHEN {ref} IS NULL THEN 'null'")
        if name in SPEC.dictionary:
            cond = f"{alias}_{name}.code IS NULL"
            col_cases.append(f"WHEN {cond} THEN '{name}'")
            reason_cases.append(f"WHEN {cond} THEN 'unknown_code'")
        elif name in SPEC.indexed:
            cond = f"v_{name}.idx IS NULL"
            col_cases.append(f"WHEN {cond} THEN '{name}'")
            reason_cases.append(f"WHEN {cond} THEN 'unseen_category'")
    return "CASE " + " ".join(col_cases) + " END", "CASE " + " ".join(reason_cases) + " END"


def scoring_joins(alias: str) -> str:
    """Joins of a table of rows to score to the codes and the vocabulary."""
    joins = [
        f"LEFT JOIN code_maps {alias}_{c} ON {alias}_{c}.map_name = '{c}' AND {alias}_{c}.source_value = {alias}.{c}"
        for c in DICT_COLS
    ]
    joins += [f"LEFT JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.category = {alias}.{c}" for c in INDEXED]
    return "\n  ".join(joins)


BLOCK_COLUMN, BLOCK_REASON = _blocking_case("s")

# CTE: checked (rows to score with blocking column and reason, codes and indexes).
SCORE_CTE = f"""
checked AS (
  SELECT s.*, {BLOCK_COLUMN} AS blocking_column, {BLOCK_REASON} AS reason,
         {", ".join(f"s_{c}.code AS {c}_code" for c in DICT_COLS)},
         {", ".join(f"v_{c}.idx AS {c}_idx" for c in INDEXED)}
  FROM staff_to_score s
  {scoring_joins('s')}
)"""


def scoring_sql(select: str) -> str:
    return f"WITH {STAFF_CTES},\n{SCORE_CTE}\n{select}"


def slot_values(alias: str = "") -> list[str]:
    """Slot value expressions, in slot order, over a row with ``*_code`` and ``*_idx`` columns."""
    p = f"{alias}." if alias else ""
    out = []
    for c in SPEC.slot_columns:
        if c in SPEC.indexed:
            out.append(f"{p}{c}_idx")
        elif c in SPEC.dictionary:
            out.append(f"{p}{c}_code::DOUBLE")
        else:
            out.append(f"{p}{c}::DOUBLE")
    return out
