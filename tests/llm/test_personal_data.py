import random
import re

from tabforge.llm.personal_data import _near, clean, entities, find_personal_data

# All addresses and numbers here are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if n % 2 == 0 else d * 2 - 9 * (d > 4) for n, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_entities_equal_those_of_the_plain_patterns():
    rnd = random.Random(5)
    parts = ["a@b.c", "_x@", ".de", "1.2.3.4", "256.", "00.", "0001", " ", "-", "+1 (555) 010-", "4111 1111 1111 1111", "9807915762804490", "7", "é", "@", "+", "\n"]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(12)))
        want = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if passes(kind, m[0])]
        assert entities(text) == [(kind, start, end) for start, _, kind, end in sorted(want)], text
    assert entities("a" * 200_000 + "1" * 200_000 + "@") == []


def test_terms_that_stand_only_beside_entities_are_spans_too(spark):
    rows = [(n, f"some words here then callme +1 (555) 010-{1000 + n} and other words", "x") for n in range(30)]
    rows += [(100 + n, "some words here then and other words " * 40, "x") for n in range(30)] + [(None, None, "x"), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None and row.doc_id < 30 and row.entities:
            text = rows[row.doc_id][1]
            assert clean(text, row.spans) == "some words here then  [phone] and other words"
        else:
            assert row.spans == row.entities == []
    assert find_personal_data(docs.limit(0)).count() == 0


def test_terms_beside_entities_are_whole_words_however_long():
    long = "x" * 300
    text = f"{long} {' ' * 500} mail joe@example.com or +1 (555) 010-1234 {'.' * 900} {long}y"
    near = _near(text, entities(text))
    assert {term for kind, term, _, _ in near if kind == "email"} == {long, "mail", long + "y"}
    assert all(text[start:end].lower() == term for _, term, start, end in near)
