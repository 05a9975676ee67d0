import random

import numpy as np

from tabforge.llm.periodic_runs import SquareCatcher, find_runs, periodic_runs


def by_hand(words):
    """Every period tried over the whole text; of equal stretches the smallest period stays."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def invented(rnd):
    """Words that repeat parts of themselves, with some words changed."""
    words = rnd.choices("abcde"[: rnd.randrange(1, 6)], k=rnd.randrange(30))
    for _ in range(rnd.randrange(4)):
        part = words[rnd.randrange(len(words) + 1) :][: rnd.randrange(1, 40)]
        words += part * rnd.randrange(7) + rnd.choices("abcxyz", k=rnd.randrange(4))
    return words


def test_runs_equal_a_plain_search():
    rnd = random.Random(5)
    for _ in range(1500):
        words = invented(rnd)
        assert find_runs(np.array([ord(word) for word in words], np.uint64)) == by_hand(words), words


def test_squares_do_not_depend_on_how_words_are_appended():
    rnd = random.Random(6)
    words = np.array([ord(word) for word in invented(rnd) * 9 + invented(rnd)], np.uint64)

    def squares(pieces):
        catcher = SquareCatcher()
        return {(size, int(b), int(p)) for piece in pieces for size, blocks, periods in catcher.append(piece) for b, p in zip(blocks, periods)}

    assert squares([words]) == squares(np.array_split(words, 13)) and squares([words])


def test_documents(spark):
    rnd = random.Random(7)
    texts = [" ".join(invented(rnd)) for _ in range(200)] + [None, "", " \t ", "ha " * 50_000 + "x", "é\x0bé\x85é é é é é é\xa0é", "a b " * 3 + "a", "a b " * 4]
    docs = spark.createDataFrame([(n % 205, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, runs string")
    wanted = []
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 50_000, 1)] if len(words) > 10_000 else by_hand(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        wanted.append((n % 205, runs, b" ".join(word for at, word in enumerate(words) if at not in gone).decode()))
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
