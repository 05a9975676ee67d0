"""Runs of repeated words: stretches in which the same few words come again and again.

Texts are read as one growing sequence of words.  Each time a block of 2^k words is
complete, it waits for its words to come again 2^k to 2^(k+1) - 1 words later.  So
each appended word ends one stretch of 2^k words for every k, which is compared with
one waiting block.  Equal ones make a square, a text that follows upon itself, and
squares next to each other belong to the same run.  Every run that holds its period
four times has such squares.  Comparing takes a few steps a word for each k.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and this many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Bytes of text appended at a time.
PIECE = 4_000_000
RUNS = "array<struct<start: long, length: long, period: long>>"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of pairs; equal pairs have equal ones."""
    found = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x632BE59BD9B4E019))
    found ^= found >> np.uint64(29)
    return found * np.uint64(0xBF58476D1CE4E5B9)


class SquareCatcher:
    """Finds squares in words, given as numbers, while they are appended."""

    def __init__(self) -> None:
        self.words = np.empty(0, np.uint64)
        #: For each k, the fingerprints of all stretches of 2^k words, by their first word.
        self.prints: list[np.ndarray] = []

    def append(self, words: np.ndarray, longest: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size 2^k: the size, the first words of blocks that came again, and
        how many words later.

        ``longest`` is the length of the longest text in the words; squares in which
        a text of that length cannot hold the period four times are not looked for.
        """
        self.words = np.concatenate([self.words, words.astype(np.uint64)])
        n = len(self.words)
        for k in count():
            size = 1 << k
            if LEAST_TIMES * size > min(n, longest or n):
                return
            if k == len(self.prints):
                self.prints.append(np.empty(0, np.uint64))
            done = len(self.prints[k])
            if k:
                halves = self.prints[k - 1]
                new = _mixed(halves[done : n - size + 1], halves[done + size // 2 : n - size // 2 + 1])
            else:
                new = self.words[done:]
            self.prints[k] = prints = np.concatenate([self.prints[k], new])
            ends = np.arange(max(done, size), len(prints))
            blocks = (ends >> k << k) - size
            hit = prints[ends] == prints[blocks]
            yield size, blocks[hit], ends[hit] - blocks[hit]


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    A run keeps its smallest period as far as its words do.
    """
    found: dict[tuple[int, int], int] = {}
    for size, blocks, periods in SquareCatcher().append(words, longest):
        # Blocks in a row that come again at the same distance are one stretch.
        order = np.lexsort((blocks, periods))
        blocks, periods = blocks[order], periods[order]
        breaks = np.flatnonzero((np.diff(periods) != 0) | (np.diff(blocks) != size)) + 1
        firsts, lasts = np.concatenate([[0], breaks]).astype(int), np.concatenate([breaks, [len(blocks)]]).astype(int) - 1
        if not len(blocks):
            continue
        # All but less than a block at either end is known to repeat.
        most = (lasts - firsts + 3) * size + periods[firsts]
        for first, last in zip(firsts[most >= LEAST_TIMES * periods[firsts]], lasts[most >= LEAST_TIMES * periods[firsts]]):
            period = int(periods[first])
            low, high = max(int(blocks[first]) - size, 0), min(int(blocks[last]) + 2 * size, len(words) - period)
            same = np.concatenate([[False], words[low:high] == words[low + period : high + period], [False]])
            edges = np.flatnonzero(same[1:] != same[:-1])
            for start, end in zip((edges[::2] + low).tolist(), (edges[1::2] + low).tolist()):
                length = end - start + period
                if length >= max(LEAST_WORDS, LEAST_TIMES * period):
                    found[start, length] = min(period, found.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in found.items())


def _pieces(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of each text, for some texts at a time."""
    piece, size = [], 0
    for text in texts:
        piece.append(text.split())  # bytes are split at the six white-space characters of ASCII
        size += len(text)
        if size >= PIECE:
            yield piece
            piece, size = [], 0
    yield piece


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    numbers: dict[bytes, int] = {}
    lengths = [len(words) for words in texts]
    ends = np.cumsum([n + 1 for n in lengths])
    line = np.empty(ends[-1] if texts else 0, np.uint64)
    for words, end in zip(texts, ends):
        line[end - 1 - len(words) : end - 1] = [numbers.setdefault(word, len(numbers)) for word in words]
        line[end - 1] = (1 << 40) + end  # a word of its own keeps neighbours apart
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(line, max(lengths, default=0)):
        text = int(np.searchsorted(ends, start, "right"))
        found[text].append((start - int(ends[text]) + lengths[text] + 1, length, period))
    return found


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[n] for n in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id_col``, ``runs`` (start, length and period of each,
    in words from 0, by start and period) and ``collapsed``, the text without repeats.

    A word goes if any run has it after that run's first period; the others are joined
    by one space.  Words end at ASCII white space only.  A null or empty text has no
    runs and an empty ``collapsed``.  Repeated rows, and rows without an id, return a
    row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _pieces([text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]):
                runs = _runs_of_texts(texts)
                named = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                collapsed = [_without_repeats(words, own) for words, own in zip(texts, runs)]
                columns = [batch["id"].slice(done, len(texts)), pa.array(named, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])
                done += len(texts)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of :func:`periodic_runs`: the number of runs, the run that holds
    its period most often (of equal ones the first, then the shortest period) with
    that number in thousandths, and SHA-256 digests of all runs and of what is left."""
    best = F.expr("""aggregate(runs, cast(null as struct<start: long, length: long, period: long>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    listed = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')")
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
