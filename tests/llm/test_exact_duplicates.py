import hashlib

import pyarrow as pa
import pytest

from tabforge.functions.batches import PART_ROWS
from tabforge.llm import exact_duplicates as module
from tabforge.llm.exact_duplicates import exact_duplicates, remember_texts

ROWS = [
    (1, "Some text", "a"), (9, "some TEXT", None), (4, "some text ", "b"), (5, "É", "c"), (6, "é", "d"), (7, None, "e"), (8, "", "f"),
    (8, "", "g"), (None, "", "h"), (None, "alone", "i"), (None, "ALONE", "j"), (10, "x" * 100_000, "k"), (11, "X" * 100_000, "l"),
]


def plain(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("size", [32, 0])
def test_equal_texts_keep_one_row_even_if_all_digests_clash(spark, monkeypatch, size):
    monkeypatch.setattr(module, "DIGEST_BYTES", size)
    found = exact_duplicates(spark.createDataFrame(ROWS, "doc_id long, text string, place string")).collect()
    assert len(found) == len(ROWS)
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(hashlib.sha256(plain(text).encode()).hexdigest(), []).append(i)
    for digest, ids in groups.items():
        rows = [r for r in found if r.text_sha256 == digest]
        last = max((i for i in ids if i is not None), default=None)
        assert sorted((r.doc_id or 0) for r in rows) == sorted((i or 0) for i in ids)
        assert {(r.keep_id, r.group_size) for r in rows} == {(last, len(ids))}
        assert [r.doc_id for r in rows if r.kept] == [last]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_state_outlives_a_restart(spark, tmp_path):
    landing, target, state = (str(tmp_path / x) for x in ("landing", "seen", "state"))
    for part in ([(1, "a", b"x", ""), (2, "b", b"y", "")], [(3, "c", b"x", "")]):
        spark.createDataFrame(part, module.SIGNED).write.mode("append").parquet(landing)
        remember_texts(spark.readStream.schema(module.SIGNED).parquet(landing), target, state).awaitTermination()
    rows = spark.read.parquet(target).collect()
    assert {(r.batch, bytes(r.digest), r.last.id, r.n) for r in rows} == {(0, b"x", 1, 1), (0, b"y", 2, 1), (1, b"x", 3, 2)}


def test_rows_made_from_one_row_of_a_file_are_told_apart(spark, tmp_path):
    spark.createDataFrame([(1, ["same", "SAME", "other"])], "doc_id long, texts array<string>").write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    found = exact_duplicates(given.selectExpr("doc_id", "explode(texts) as text")).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (2, False), (2, True)]
    assert len({r.place for r in found}) == 3
    assert module._one_row_each(given.where("doc_id > 0").select("doc_id"))


def test_texts_are_hashed_a_few_rows_at_a_time():
    texts = [f"Text {n}" for n in range(1000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "text": texts, "place": texts})
    found = list(module._signer(False)(iter([batch])))
    assert max(part.num_rows for part in found) <= PART_ROWS
    assert [x for part in found for x in part["sha256"].to_pylist()] == [hashlib.sha256(text.lower().encode()).hexdigest() for text in texts]
