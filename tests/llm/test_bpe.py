import os

import pytest
from tokenizers import Tokenizer

from tabforge.llm.bpe import Vocabulary, WordEncoder, decode, encode, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def numbers(found):
    return [memoryview(x).cast("i").tolist() for x in found]


def test_every_character_and_every_token_encodes_as_in_the_library(vocabulary, library):
    encoder = WordEncoder(Vocabulary(vocabulary))
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["\n".join(f"{c}a1 {c}" for c in characters[n : n + 500]) for n in range(0, len(characters), 500)]
    texts += [text.decode("utf-8", "replace") for text in encoder.vocabulary.bytes.values()]
    want = library.encode_batch(texts, add_special_tokens=False)
    wrong = [t[:80] for t, got, w in zip(texts, numbers(encoder.encode(texts)), want) if got != w.ids]
    assert wrong == []


def test_texts_round_trip(spark, vocabulary, library, sf0001):
    odd = [None, "", " ", "\n\n  x", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "=" * 3000, "ab" * 2000, "I'll  can't\t\r\n", "\x00\x85", "日本語 👩‍👩‍👧"]
    given = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()] + odd + odd
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(given)], "doc_id long, text string, token_ids int")
    found = {r.doc_id: r for r in decode(encode(docs, vocabulary), vocabulary).collect()}
    for n, text in enumerate(given):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[n].token_ids == ids
        assert found[n].text == (text or "")
    assert encode(docs.limit(0), vocabulary).count() == 0


def test_cut_characters_and_missing_ids(spark, vocabulary, library):
    ids = library.encode("👩", add_special_tokens=False).ids
    rows = spark.createDataFrame([(1, ids[:1]), (2, None), (None, [])], "doc_id long, token_ids array<int>")
    assert {r.doc_id: r.text for r in decode(rows, vocabulary).collect()} == {1: library.decode(ids[:1]), 2: "", None: ""}
