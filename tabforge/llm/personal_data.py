"""Personal data, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Then the corpus itself tells which terms reveal them: a term discloses a kind of
entity by the share of that entity's information which seeing the term gives,
log(P(near | term) / P(near)) / -log P(near), counted over all documents.  Near
an entity, terms above one threshold are generalised and above another removed.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import shared_dir

KINDS = ("email", "ip", "card", "phone", "remove", "generalise")
# A match begins where a run of its first characters does, or where the last match
# ended (\G); trying every character of a long run would take quadratic time.
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")

#: Terms on either side of an entity that are counted as near it.
WINDOW = 5
#: Occurrences near a kind of entity from which a term is judged.
LEAST_NEAR = 20
#: Share of an entity's information from which a near term is generalised, and removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the entities in a text, by start, then kind."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text)]
    numbers = list(_CARD.finditer(text))
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(part[-4:]) < 256 and not part[:-4].strip("0") for part in m[0].split("."))]
    for m in numbers:
        digits = re.sub(r"[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _near(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, str, int, int]]:
    """Kind of entity, term, start and end of the terms near entities.

    Terms are whole words, however far away; those that are part of an entity are left out.
    """
    starts, ends = array("q"), array("q")
    for term in _TERM.finditer(text):
        starts.append(term.start())
        ends.append(term.end())
    near = set()
    for kind, start, end in found:
        before, after = bisect_right(ends, start), bisect_left(starts, end)
        near |= {(kind, n) for n in (*range(max(0, before - WINDOW), before), *range(after, min(len(starts), after + WINDOW)))}
    inside = set()
    for _, start, end in found:
        inside.update(range(bisect_right(ends, start), bisect_left(starts, end)))
    return sorted((kind, text[starts[n] : ends[n]].lower(), starts[n], ends[n]) for kind, n in near if n not in inside)


SPAN = "struct<kind: string, start: int, end: int>"
FOUND = f"id long, spans array<{SPAN}>, near array<struct<kind: string, term: string, start: int, end: int>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    term = pa.struct([("kind", pa.string()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        spans, near = [], []
        for text in batch["text"].to_pylist():
            found = entities(text or "")
            spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
            near.append([dict(zip(("kind", "term", "start", "end"), x)) for x in (_near(text, found) if found else ())])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, pa.list_(span)), pa.array(near, pa.list_(term))], ["id", "spans", "near"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms: Counter[str] = Counter()
        for text in batch["text"].to_pylist():
            terms.update(_TERM.findall((text or "").lower()))
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms.keys(), pa.string()), "n": pa.array(terms.values(), pa.int64())})


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``kind``, ``term`` and ``disclosure`` of the terms that give entities away."""
    counts = docs.select("text").mapInArrow(_count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).checkpoint()
    near = found.select(F.explode("near").alias("near")).groupBy("near.kind", "near.term").agg(F.count("*").alias("beside")).checkpoint()
    # One row for each kind, and the number of all terms.
    rates = near.groupBy("kind").agg(F.sum("beside").alias("all_beside"))
    every = counts.agg(F.sum("n")).first()[0] or 1
    judged = near.where(F.col("beside") >= LEAST_NEAR).join(counts, "term").join(rates, "kind")
    chance = F.col("all_beside") / F.lit(every)
    disclosure = F.log(F.least(F.col("beside") / F.col("n"), F.lit(1.0)) / chance) / -F.log(chance)
    return judged.select("kind", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``entities`` and ``spans`` for each row of ``docs``.

    Both are arrays of kind, start and end in characters, end exclusive, by
    start, then kind; ``spans`` also has the terms to remove or generalise.  A
    null text has none.  Repeated rows and rows without an id return a row each.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_find, FOUND).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    action = F.when(F.col("disclosure") >= REMOVE_FROM, "remove").otherwise("generalise")
    more = (
        found.select("row", F.inline("near"))
        .join(disclosing_terms(texts, found), ["kind", "term"])
        .groupBy("row", "start", "end").agg(F.max(action).alias("kind"))
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )
    order = "array(" + ", ".join(f"'{kind}'" for kind in KINDS) + ")"
    both = f"concat(spans, coalesce(more, cast(array() as array<{SPAN}>)))"
    keyed = f"array_sort(transform({both}, x -> named_struct('start', x.start, 'n', array_position({order}, x.kind), 'kind', x.kind, 'end', x.end)))"
    return found.join(more, "row", "left").select(
        F.col("id").alias(id_col), F.col("spans").alias("entities"), F.expr(f"transform({keyed}, x -> named_struct('kind', x.kind, 'start', x.start, 'end', x.end))").alias("spans")
    )


def clean(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with entities named by kind, and revealing terms generalised or removed."""
    out, done = [], 0
    for kind, start, end in spans:
        if end > done:
            out += [text[done:start], "" if kind == "remove" else "[word]" if kind == "generalise" else f"[{kind}]"]
            done = end
    return "".join(out) + text[done:]
