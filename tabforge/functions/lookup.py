"""Dictionary lookup and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits, and nothing else.
INT_TEXT = r"^-?[0-9]+\z"


_SPECIAL = {"'": "chr(39)", "\\": "chr(92)"}


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string expression that any parser setting reads alike.

    A quote or a backslash is spelled ``chr(39)`` or ``chr(92)`` inside a
    ``concat`` rather than escaped, since escapes depend on
    ``spark.sql.parser.escapedStringLiterals``; the optimizer folds the
    ``concat`` back into one literal.
    """
    if not any(ch in value for ch in _SPECIAL):
        return f"'{value}'"
    parts, run = [], ""
    for ch in value:
        if ch in _SPECIAL:
            if run:
                parts.append(f"'{run}'")
                run = ""
            parts.append(_SPECIAL[ch])
        else:
            run += ch
    if run:
        parts.append(f"'{run}'")
    return f"concat({', '.join(parts)})"


def sql_name(name: str) -> str:
    """``name`` as a quoted Spark SQL column name."""
    return "`" + name.replace("`", "``") + "`"


def in_list(column_sql: str, values) -> str:
    """SQL that ``column_sql`` equals one of ``values`` exactly (false when there are none)."""
    values = list(values)
    if not values:
        return "false"
    return f"{column_sql} IN ({', '.join(sql_string(v) for v in values)})"


def map_literal(mapping: dict[str, int]) -> Column:
    """A literal ``map<string,int>``; Catalyst folds it into a constant.

    It is written as one SQL expression, so building it costs one call into
    the JVM however many entries it has.
    """
    if not mapping:
        return F.expr("cast(map() AS map<string,int>)")
    pairs = ", ".join(f"{sql_string(k)}, {int(v)}" for k, v in sorted(mapping.items()))
    return F.expr(f"map({pairs})")


def code_lookup(col: Column | str, mapping: dict[str, int]) -> Column:
    """Code of ``col`` in ``mapping`` as an INT; null when absent or null.

    Matching is exact: no trimming and no case folding.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(map_literal(mapping), c).cast("int")


def strict_int(col: Column | str) -> Column:
    """Text to INT when it is an optional minus and digits within 32 bits.

    Anything else (``NA``, ``12.5``, ``1,200``, ``+3``, `` 4``) gives null,
    and so does a value outside the 32-bit range.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def strict_int_sql(text_sql: str) -> str:
    """SQL form of :func:`strict_int` over the SQL expression ``text_sql``."""
    return f"CASE WHEN {text_sql} RLIKE {sql_string(INT_TEXT)} THEN try_cast({text_sql} AS INT) END"
