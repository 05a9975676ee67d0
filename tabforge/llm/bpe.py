"""Byte-pair encoding and decoding of texts.

The last token of a prefix's encoding follows from the encodings of shorter
prefixes: it is the one token that ends the prefix and stays apart from the
last token of what comes before it.  So the distinct words of a batch go into a
trie, kept as its branches in depth-first order, and one walk finds the last
token at every node; words that begin alike share the work on what they have in
common.  A word's tokens are read back from its node, last token first.
"""

from __future__ import annotations

import gc
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words before merging bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words that go into one trie.
TRIE_WORDS = 20_000
#: Bytes of encoded words that a task remembers, and what an entry takes besides its text and ids.
REMEMBERED_BYTES, ENTRY_BYTES = 64_000_000, 200
#: Texts encoded or decoded at a time.
ROWS = 500
NEVER = 1 << 60


def read_vocabulary(path: str | None = None) -> str:
    """The text of a byte-level BPE ``tokenizer.json`` file, read on the driver.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: its own if it
    is visible, else the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class Vocabulary:
    """Tokens, their bytes and the merges that make them."""

    def __init__(self, source: str):
        file = json.loads(source)
        model, before = file["model"], file["pre_tokenizer"] or {}
        plain = model["type"] == "BPE" and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
        if not plain or file["normalizer"] or any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in file["added_tokens"]):
            raise ValueError("only byte-level BPE files without normalising or trimming are read")
        letters = _byte_letters()
        self.bytes = {n: bytes(letters[c] for c in token) for token, n in model["vocab"].items()}
        self._number_beginnings()
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            one, two = merge.split(" ") if isinstance(merge, str) else merge
            pair = model["vocab"][one], model["vocab"][two]
            self.ranks[pair] = rank
            self.parts.setdefault(model["vocab"][one + two], (rank, *pair))
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.bytes |= {n: text.encode() for text, n in self.special.items()}
        ordered = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, ordered)) + ")") if ordered else None

    def _number_beginnings(self) -> None:
        """Numbers every beginning of a token.  ``steps`` leads from a beginning
        and a byte to the next one, 0 being the empty one; ``whole`` has the
        token that a beginning is, or -1, and ``lengths`` its length."""
        self.steps: dict[int, int] = {}
        self.whole, self.lengths = array("i", [-1]), array("i", [0])
        for token, text in self.bytes.items():
            place = 0
            for length, byte in enumerate(text, 1):
                step = place << 8 | byte
                place = self.steps.get(step, 0)
                if not place:
                    place = self.steps[step] = len(self.whole)
                    self.whole.append(-1)
                    self.lengths.append(length)
            self.whole[place] = token

    @cached_property
    def _table(self) -> pa.Array:
        return pa.array(map(self.bytes.get, range(max(self.bytes) + 1)), pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of token ids."""
        tokens = self._table.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or outside the vocabulary")
        # The tokens lie one after another in memory, as their texts do; only the cuts differ.
        cuts = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy())]).astype(np.int32)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts[ends]), tokens.buffers()[2] or pa.py_buffer(b"")])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.as_py().decode("utf-8", "replace") for text in texts], pa.string())

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens.

        Goes back in time through the tokens that touched the border, undoing
        the later merge first.  A pair that met before either side grew, and
        whose merge came before that growth, would have merged.
        """
        left_grew = right_grew = NEVER
        while True:
            rank = self.ranks.get((left, right), NEVER)
            if rank < left_grew and rank <= right_grew and rank != NEVER:
                return False
            one, two = self.parts.get(left), self.parts.get(right)
            if one is None and two is None:
                return True
            if two is None or (one is not None and one[0] > two[0]):
                left_grew, left = one[0], one[2]
            else:
                right_grew, right = two[0], two[1]


def trie_branches(words: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """The trie of sorted distinct words, depth first: for each word the depth at
    which it leaves the path to the word before, and its own branch from there."""
    sizes = np.array([len(word) for word in words])
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer(b"".join(words), np.uint8)
    depths = np.arange(len(letters)) - np.repeat(starts, sizes)
    before = np.repeat(np.concatenate([[0], starts[:-1]]), sizes) + depths
    # The first byte that differs, or that the word before does not have.
    leaves = (depths >= np.repeat(np.concatenate([[0], sizes[:-1]]), sizes)) | (letters != letters[before])
    places = np.flatnonzero(leaves)
    shared = depths[places[np.searchsorted(places, starts)]]
    return ((depth, word[depth:]) for depth, word in zip(shared.tolist(), words))


class WordEncoder:
    """Encodes words, remembering those it has seen as 32-bit ids in bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.text_bytes = 0

    def learn(self, words: Iterable[str]) -> None:
        """Encodes the words that are not known yet."""
        if self.text_bytes + ENTRY_BYTES * (len(self.known) + len(self.apart)) > REMEMBERED_BYTES:
            self.known.clear()
            self.apart.clear()
            self.text_bytes = 0
        new = sorted(set(words).difference(self.known))
        collects = gc.isenabled()
        gc.disable()  # tries have no cycles, and looking for some takes longer than the walk
        try:
            for start in range(0, len(new), TRIE_WORDS):
                self._walk(new[start : start + TRIE_WORDS])
        finally:
            if collects:
                gc.enable()

    def _walk(self, words: list[str]) -> None:
        # Along the path to a node, last[depth] is the last token there, and begun[depth]
        # the beginnings of tokens that end there, longest first.
        vocabulary, apart = self.vocabulary, self.apart
        step_to, whole, lengths = vocabulary.steps.get, vocabulary.whole, vocabulary.lengths
        last, begun = [-1], [[0]]
        for word, (depth, branch) in zip(words, trie_branches([word.encode() for word in words])):
            del last[depth + 1 :], begun[depth + 1 :]
            open_ = begun[depth]
            for depth, byte in enumerate(branch, depth + 1):
                open_ = [place for before in open_ if (place := step_to(before << 8 | byte))]
                for place in open_:
                    token = whole[place]
                    if token < 0:
                        continue
                    start = depth - lengths[place]
                    if not start:
                        break
                    pair = last[start], token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = vocabulary.stay_apart(*pair)
                    if fits:
                        break
                else:
                    raise ValueError("the vocabulary lacks some bytes")
                open_.append(0)
                last.append(token)
                begun.append(open_)
            self.known[word] = found = self._read_back(last)
            self.text_bytes += len(word) + len(found)

    def _read_back(self, last: list[int]) -> bytes:
        found, depth, size = array("i"), len(last) - 1, self.vocabulary.bytes
        while depth:
            found.append(last[depth])
            depth -= len(size[last[depth]])
        found.reverse()
        return found.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit integers in bytes."""
        cut = []
        for text in texts:
            pieces = self.vocabulary.specials.split(text) if self.vocabulary.specials else [text]
            # Special tokens stand at odd places.
            cut.append([WORDS.findall(piece) if n % 2 == 0 else piece for n, piece in enumerate(pieces)])
        self.learn(set().union(*(words for pieces in cut for words in pieces[::2])))
        known, special = self.known.__getitem__, self.vocabulary.special
        return [
            b"".join(
                b"".join(map(known, piece)) if n % 2 == 0 else np.int32(special[piece]).tobytes()
                for n, piece in enumerate(pieces)
            )
            for pieces in cut
        ]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) for each row of ``docs``.

    ``vocabulary`` is what :func:`read_vocabulary` returns.  Whole texts are
    encoded; the strings of special tokens become those tokens, and none are
    added.  A null or empty text has no tokens.  Repeated rows, and rows
    without an id, return a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers outlive their tasks, so neither the vocabulary nor the words outlive this one.
        encoder = WordEncoder(Vocabulary(shared.value))
        for batch in _chunks(batches):
            found = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(ends), ids)], ["id", "token_ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``id_col``, ``token_ids`` and their ``text``, special tokens included.

    Bytes that are not UTF-8, which a cut list of ids can give, become U+FFFD.
    Null or no ids give an empty text; an id outside the vocabulary is an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in _chunks(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], batch["token_ids"], vocabulary.decode(batch["token_ids"])], ["id", "token_ids", "text"])

    ids = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("token_ids"))
    kind = ids.schema["id"].dataType.simpleString()
    return ids.mapInArrow(run, f"id {kind}, token_ids array<int>, text string").withColumnRenamed("id", id_col)
