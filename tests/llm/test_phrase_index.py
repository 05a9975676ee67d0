import random
import re

from tabforge.llm.phrase_index import PhraseIndex, copied_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def cut(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, window):
    """Every window compared with every place of every document."""
    found = []
    for i, text in docs:
        words, hit, ids = cut(text), set(), set()
        for item, passage in items:
            own = cut(passage)
            size = min(window, len(own))
            for begin in range(len(own) - size + 1 if size and item is not None else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[begin : begin + size]:
                        hit |= set(range(at, at + size))
                        ids.add(item)
        found.append((i, len(words), sorted(hit), sorted(ids)))
    return sorted(found, key=str)


def test_passages_equal_a_plain_search(spark):
    rnd = random.Random(3)
    vocabulary = [*"abcdé", "the", "of", "Ü", "9"]  # few words, so that passages repeat and overlap
    items = [(n, " ".join(rnd.choices(vocabulary, k=rnd.choice([1, 2, 3, 5, 9, 14])))) for n in range(25)]
    items += [(3, "c c c c c c"), (90, None), (91, " .,"), (None, "a b c d e"), (92, "zebra a b c d")]
    docs = [(n, "-".join(rnd.choices(vocabulary, k=rnd.choice([0, 1, 3, 40, 90])))) for n in range(60)]
    docs += [(60, "x, " + items[5][1].upper() + "! y"), (61, None), (61, ""), (None, items[7][1]), (0, docs[0][1]), (0, "c C c c c c c")]
    docs += [(62, "q " * 30_000 + items[6][1])]
    texts = spark.createDataFrame(docs, "doc_id long, text string").withColumnsRenamed({"doc_id": "key"})
    texts = texts.selectExpr("key as doc_id", "text", "'x' as term", "1 as row", "2 as pos")  # names used inside
    given = spark.createDataFrame(items, "item_id long, text string").repartition(3)
    for window in (4, 10):
        rows = copied_passages(PhraseIndex(texts, given, window)).collect()
        assert sorted(((r.id, r.n_words, r.hit, r.items) for r in rows), key=str) == by_hand(docs, items, window)


def test_close_words_count_as_a_proximity_match(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame(
        [(1, "x one two three four five six"), (2, "one two x three four five six"), (3, "one three two four six five"), (4, "one two x x x three four five six")],
        "doc_id long, text string",
    )
    index = PhraseIndex(docs, spark.createDataFrame([("a", item)], "item_id string, text string"))
    names = {r.row: r.id for r in index.documents.collect()}
    assert {names[r.row] for r in index.matches().collect()} == {1}
    assert {names[r.row] for r in index.matches(slop=1).collect()} == {1, 2, 3}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert copied_passages(PhraseIndex(docs.limit(0), items)).count() == 0
    assert [tuple(r) for r in copied_passages(PhraseIndex(docs, items.limit(0))).collect()] == [(1, 2, [], [])]
