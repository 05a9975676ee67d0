import random

from tabforge.llm.components import connected_components
from tabforge.llm.near_duplicates import ROWS, bands_for, near_duplicates
from tabforge.llm.shingles import PIECE, word_hashes


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts, percent=85):
    """Every pair compared, then the links followed."""
    sets = {i: shingles(t) for i, t in texts.items()}
    top = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                x, y = sets[a], sets[b]
                if x and y and 100 * len(x & y) >= percent * len(x | y) and top[a] != top[b]:
                    top[a] = top[b] = min(top[a], top[b])
                    changed = True
    return sets, top


def test_groups_equal_those_of_a_comparison_of_all_pairs(spark):
    # Invented texts: copies of a few originals, each with some words replaced.
    rnd = random.Random(3)
    texts = {}
    for n in range(8):
        words = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice([6, 40, 300]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(9)}"
            texts[len(texts) + 10] = rnd.choice([" ", "\n", " \t"]).join(copy)
    texts |= {500: None, 501: "", 502: " \n", 503: "one two", 504: "ONE\x0btwo", 505: "É a b", 506: "é a b", 507: "a\x85b c", 508: "a b c"}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    sets, top = groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), top[i], top[i] == i) for i in texts}


def test_words_of_long_texts_hash_alike_in_any_piece():
    words = [b"v%d" % (i % 70_000) for i in range(300_000)]
    words[99_999] = words[200_000] = b"z" * (PIECE + 5)
    hashes = word_hashes(b" \n".join(words) + b"\t")
    assert len(hashes) == 300_000
    assert hashes[99_999] == hashes[200_000]
    assert len(set(hashes.tolist())) == len(set(words))


def test_repeated_rows_missing_ids_and_other_columns(spark):
    text = "some words that are said here more than once"
    rows = [(3, text, 1, "a"), (3, text, 2, "b"), (None, text, 3, "c"), (5, text, 4, None), (5, "another text", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int, digest string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, None, False), (3, 3, True), (3, 3, True), (5, 3, False), (5, 5, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_follow_long_paths(spark):
    path = [(i, i + 1) for i in range(0, 60)] + [(100, 105), (105, 103), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {105: 100, 103: 100}


def test_bands_follow_the_similarity_asked_for():
    assert bands_for(85) == 20
    assert bands_for(100) >= 2
    for percent in (50, 80, 85, 95):
        assert (1 - (percent / 100) ** ROWS) ** bands_for(percent) <= 1e-5
