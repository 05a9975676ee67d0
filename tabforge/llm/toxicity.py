"""Toxic texts by a learned lexicon that also catches misspelled terms.

Terms that mark toxic texts are learned from labelled ones and kept in a trie.
Each distinct word of a batch is a Levenshtein automaton that walks the trie and
gives up where no term can be near enough any more.  A window of words around each
match is scored to tell a quotation from abuse: quotation marks, followed from the
start of each paragraph, speak for a quotation, and so do words that are learned to
stand beside quoted terms.  The counts of matches and of quoted ones give a calibrated
score, in which a misspelled term weighs as much as a plain one.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.labelled import fit_logistic, labelled_sample
from tabforge.llm.shingles import MinMaxSignature, shingle_hashes

#: Labelled texts of each kind that a model is fitted on.
SAMPLE = 5000
#: Edits allowed in words from this length on; shorter ones must match exactly.
EDITS, FUZZY_FROM = 1, 5
#: Toxic texts that a term occurs in at least; near copies count as one.
LEAST = 3
#: Bands, and values in each, by which near copies are told.
COPY_BANDS = 20, 10
#: Letters of the stems that are tried besides whole words.
STEMS = (4, 5, 6)
#: Words on either side of a match that are scored.
WINDOW = 8
#: What quotation marks add to a window's score, and the score from which a match is quoted.
MARKED, QUOTED_FROM = 3.0, 1.0
#: Standard errors by which a word must be more frequent beside quoted terms, or beside others, to count.
SURE = 4
#: Windows of either kind that a word occurs in at least, to count.
LEAST_WINDOWS = 10
#: Words whose matches a worker remembers.
REMEMBERED = 1_000_000
TOXIC_FROM = 0.7
WORD = re.compile(r"[^\W\d_]+")
#: Quotation marks and ends of paragraphs, and the marks that close what each mark opens.
MARKS = re.compile(r"[\"“”„«»]|\n\s*\n")
CLOSED_BY = {'"': '"”', "“": '”“"', "”": "”", "„": '“”"', "«": "»", "»": "«»"}


def quotations(text: str) -> list[tuple[int, int]]:
    """Where the outermost quotations of a text begin and end.

    A mark without its partner in the paragraph quotes nothing, unless the next
    paragraph takes the quotation up with the same mark.
    """
    found: list[tuple[int, int]] = []
    waiting: dict[str, list[int]] = {sign: [] for sign in CLOSED_BY}

    def close(start: int, end: int) -> None:
        for places in waiting.values():
            while places and places[-1] >= start:
                places.pop()
        while found and found[-1][0] > start:
            found.pop()
        found.append((start, end))

    for mark in MARKS.finditer(text):
        sign, start, end = mark.group(), mark.start(), mark.end()
        if sign not in CLOSED_BY:
            first = min((places[0] for places in waiting.values() if places), default=None)
            if first is not None and text[end : end + 1] == text[first]:
                close(first, start)
            for places in waiting.values():
                places.clear()
            continue
        before, after = text[start - 1 : start].strip(), text[end : end + 1].strip()
        opens = before in ("", *"([{-–—") and after != ""
        partner = None if opens else max((places[-1] for other, places in waiting.items() if places and sign in CLOSED_BY[other]), default=None)
        if partner is not None:
            close(partner, end)
        elif opens or not before or after.isalnum():
            waiting[sign].append(start)
    return found


class Lexicon:
    """Terms in a trie; a term that ends in ``*`` is a stem, which any ending may follow.

    ``ordinary`` has words and beginnings of words that are near a term but no misspelling
    of it, and ``context`` how strongly a word beside a match speaks for a quotation.
    """

    def __init__(self, terms: list[str], ordinary: Iterable[str] = (), context: dict[str, float] | None = None):
        self.context = context or {}
        self.trie: dict = {}
        self.ordinary = frozenset(ordinary)
        self.shortened: set[str] = set()
        self.halves: set[tuple[int, bool, str]] = set()
        for term in terms:
            stem = term.rstrip("*")
            node = self.trie
            for letter in stem:
                node = node.setdefault(letter, {})
            node["*" if term.endswith("*") else ""] = term
            if stem == term:
                # One edit leaves one half of a term as it is, and its length within one.
                halves = (True, term[: len(term) // 2]), (False, term[len(term) // 2 :])
                self.halves |= {(len(term) + more, *half) for half in halves for more in (-1, 0, 1)}
            else:
                # A stem and a beginning one edit apart are equal once either or both lose a letter.
                self.shortened |= {stem, *(stem[:n] + stem[n + 1 :] for n in range(len(stem)))}
        self.beginnings = sorted({len(stem) for stem in self.shortened})
        self.sizes: dict[int, set[int]] = {}
        for length, _, half in self.halves:
            self.sizes.setdefault(length, set()).add(len(half))
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        """Looks up the words that are not known yet: 0 for no term near a word,
        1 for a term, 2 for a misspelled one."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self._search(word)

    def _near_stem(self, word: str) -> bool:
        shortened = self.shortened
        return any(word[:n] in shortened or any(word[:i] + word[i + 1 : n + 1] in shortened for i in range(n)) for n in self.beginnings)

    def _readings(self, word: str) -> Iterator[tuple[int, str]]:
        """Edits made and letters read, for each way to read a word, or its beginning, as a term."""
        size, halves = len(word), self.halves
        near = size >= FUZZY_FROM and any((size, True, word[:n]) in halves or (size, False, word[-n:]) in halves for n in self.sizes.get(size, ()))
        edits = EDITS if near or (size >= FUZZY_FROM and self._near_stem(word)) else 0
        # States of the word's automaton: letters read and edits made, each at a node of the trie.
        waiting = [(self.trie, 0, 0)]
        while waiting:
            node, place, used = waiting.pop()
            if "*" in node:
                yield used, word[:place]
            if place == size and "" in node:
                yield used, word
            if place < size and (child := node.get(word[place])) is not None:
                waiting.append((child, place + 1, used))
            if used < edits:
                if place < size:
                    waiting.append((node, place + 1, used + 1))
                for letter, child in node.items():
                    if letter not in ("", "*"):
                        waiting.append((child, place, used + 1))
                        if place < size:
                            waiting.append((child, place + 1, used + 1))

    def misspelled(self, word: str) -> set[str]:
        """The parts of a word that are near a term, if none is a term."""
        found = set()
        for used, read in self._readings(word):
            if not used:
                return set()
            found.add(read)
        return found

    def _search(self, word: str) -> int:
        near = 0
        for used, read in self._readings(word):
            if not used:
                return 1
            if read not in self.ordinary:
                near = 2
        return near

    def matches(self, text: str) -> list[tuple[int, bool, set[str]]]:
        """For each match: 1 if it is plain, 2 if misspelled; whether it stands between
        quotation marks; and the words of its window."""
        text = text.lower()
        words = WORD.findall(text)
        self.learn(words)
        kinds = [*map(self.known.__getitem__, words)]
        hits = [n for n, kind in enumerate(kinds) if kind]
        spans = quotations(text) if hits else []
        places = [word.start() for word in WORD.finditer(text)] if spans else []
        found = []
        for n in hits:
            before = bisect(spans, (places[n],)) if spans else 0
            marked = before > 0 and places[n] < spans[before - 1][1]
            found.append((kinds[n], marked, {*words[max(0, n - WINDOW) : n], *words[n + 1 : n + 1 + WINDOW]}))
        return found

    def counts(self, text: str) -> tuple[int, int, int]:
        """Plain, misspelled and quoted matches in a text."""
        found = [0, 0, 0]
        for kind, marked, window in self.matches(text):
            score = MARKED * marked + sum(self.context.get(word, 0.0) for word in window)
            found[2 if score >= QUOTED_FROM else kind - 1] += 1
        return found[0], found[1], found[2]


def ordinary_words(sample: DataFrame, terms: list[str]) -> list[str]:
    """Words and beginnings of words one edit from a term that occur in texts that are
    not toxic, and so are words of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            words = {word for text in batch["text"].to_pylist() for word in WORD.findall(text.lower())}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(set().union(*map(lexicon.misspelled, words))), pa.string())], ["word"])

    return [row.word for row in sample.where("label = 0").select("text").mapInArrow(run, "word string").distinct().collect()]


def copied_texts(toxic: DataFrame) -> list[tuple[int, int, int]]:
    """``label``, ``id`` and the first id of its group for each text that is a near copy of another.

    Texts are near copies if they share a band of ten values: nearly all do at a
    similarity of 0.9, and one pair in fifty at 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = MinMaxSignature(*COPY_BANDS)
        for batch in batches:
            hashes = [shingle_hashes(text.as_py()) for text in batch["text"].cast(pa.large_binary())]
            keys = pa.array([signature.band_keys(x) if len(x) else None for x in hashes], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], keys], ["id", "keys"])

    first: dict[int, int] = {}

    def find(text: int) -> int:
        while first[text] != text:
            first[text] = text = first[first[text]]
        return text

    seen: dict[tuple[int, int], int] = {}
    for text, keys in sorted(toxic.select("id", "text").mapInArrow(run, "id long, keys array<long>").collect(), key=lambda row: row.id):
        first[text] = text
        for band in enumerate(keys or ()):
            one, two = find(seen.setdefault(band, text)), find(text)
            first[max(one, two)] = min(one, two)
    return [(1, text, find(text)) for text in first if find(text) != text]


def learn_terms(sample: DataFrame) -> list[str]:
    """Words and stems far more frequent in toxic texts than in others.

    Counts texts, not occurrences, and asks for a ratio of odds that even its
    lower confidence bound keeps.  Toxic texts that are near copies count as one.
    A stem stands for its words if it occurs in twice as many toxic texts as any
    one of them.  Only the lexicon and the signatures of toxic texts reach the
    driver.
    """
    rows = sample.distinct().withColumn("id", F.xxhash64("text"))
    copies = sample.sparkSession.createDataFrame(copied_texts(rows.where("label = 1")), "label int, id long, first long")
    texts = rows.join(F.broadcast(copies), ["label", "id"], "left").select("label", F.coalesce("first", "id").alias("origin"), "text").persist()
    sizes = dict(texts.select("label", "origin").distinct().groupBy("label").count().collect())
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0))

    def stems(letters: int) -> Column:
        return F.transform(words, lambda word: F.when(F.length(word) > letters, F.concat(F.left(word, F.lit(letters)), F.lit("*"))))

    terms = F.explode(F.array_distinct(F.array_compact(F.concat(words, *map(stems, STEMS))))).alias("term")
    counted = texts.select("label", "origin", terms).distinct().groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    bound = F.expr(
        f"ln((toxic + .5) / {sizes.get(1, 0) + 1}) - ln((other + .5) / {sizes.get(0, 0) + 1}) - 1.64 * sqrt(1 / (toxic + .5) + 1 / (other + .5))"
    )
    best = counted.where(F.col("toxic") >= LEAST).withColumn("bound", bound).where("bound > 1.5").orderBy(F.desc("bound"), "term").collect()
    texts.unpersist()

    found = {row.term: row.toxic for row in best}
    kept: list[str] = []
    for stem in sorted((term for term in found if term.endswith("*")), key=len):
        commonest = max((n for term, n in found.items() if not term.endswith("*") and term.startswith(stem[:-1])), default=0)
        if found[stem] >= 2 * commonest and not any(stem.startswith(short[:-1]) for short in kept):
            kept.append(stem)
    return kept + [term for term in found if not term.endswith("*") and not any(term.startswith(stem[:-1]) for stem in kept)]


def learn_context(sample: DataFrame, terms: list[str], ordinary: list[str]) -> dict[str, float]:
    """Words far more, or far less, frequent beside terms between quotation marks than
    beside others, with the logarithm of the ratio.  Only plain matches teach, as
    misspelled ones are often other words.

    So quotations without marks are told by what writers say around those with marks.
    Equal windows count once, so copies of a text add nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, ordinary)
        for batch in batches:
            found = [(marked, sorted(window)) for text in batch["text"].to_pylist() for kind, marked, window in lexicon.matches(text) if kind == 1]
            columns = pa.array([int(x) for x, _ in found], pa.int32()), pa.array([x for _, x in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns], ["quoted", "words"])

    windows = sample.mapInArrow(run, "quoted int, words array<string>").distinct().checkpoint()
    sizes = dict(windows.groupBy("quoted").count().collect())
    counted = windows.select("quoted", F.explode("words").alias("word")).groupBy("word").agg(F.sum("quoted").alias("q"), F.sum(1 - F.col("quoted")).alias("o"))
    ratio = F.expr(f"ln((q + .5) / {sizes.get(1, 0) + 1}) - ln((o + .5) / {sizes.get(0, 0) + 1})")
    sure = F.abs("ratio") > SURE * F.expr("sqrt(1 / (q + .5) + 1 / (o + .5))")
    common = counted.where(F.greatest("q", "o") >= LEAST_WINDOWS)  # the error says little of rare words
    return {row.word: row.ratio for row in common.withColumn("ratio", ratio).where(sure).collect()}


def _matches(docs: DataFrame, terms: list[str], ordinary: list[str], context: dict[str, float], carried: str, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, ordinary, context)
        for batch in batches:
            found = [lexicon.counts(text or "") for text in batch["text"].to_pylist()]
            columns = [pa.array([x[n] for x in found], pa.int64()) for n in range(3)]
            yield pa.RecordBatch.from_arrays([batch[carried], *columns], [carried, "plain", "misspelled", "quoted"])

    return docs.select(carried, "text").mapInArrow(run, f"{carried} {kind}, plain long, misspelled long, quoted long")


class ToxicityModel:
    def __init__(self, terms: list[str], ordinary: list[str], context: dict[str, float], coefficients: np.ndarray):
        self.terms, self.ordinary, self.context, self.coefficients = terms, ordinary, context, coefficients


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, label: str = "toxic") -> ToxicityModel:
    """Learns terms, their context and the weights of matches from a bounded sample of
    labelled rows outside the fold ``held_out``.

    Without toxic examples all scores are low.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE, folds, held_out).checkpoint()
    terms = learn_terms(sample)
    ordinary = ordinary_words(sample, terms)
    context = learn_context(sample, terms, ordinary)
    rows = [tuple(row) for row in _matches(sample, terms, ordinary, context, "label", "int").groupBy("label", "plain", "misspelled", "quoted").count().collect()]
    if len({label for label, *_ in rows}) < 2:
        return ToxicityModel(terms, ordinary, context, np.array([0.0, 0.0, -3.0]))
    given, plain, misspelled, quoted, weights = np.array(rows, float).T
    features = np.log1p(np.column_stack([plain + misspelled, quoted]))
    found = fit_logistic(features, given, weights, 1.0)
    while (found[:-1] < -1e-6).any():  # a match never speaks for a text
        features[:, found[:-1] < -1e-6] = 0
        found = fit_logistic(features, given, weights, 1.0)
    return ToxicityModel(terms, ordinary, context, found)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``predicted`` (1 from 0.7 on), and the
    numbers of ``plain``, ``misspelled`` and ``quoted`` matches.

    Whole texts are read; a null text counts as empty and has no matches.
    Repeated rows and rows without an id return a row each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = _matches(texts, model.terms, model.ordinary, model.context, "id", "long")
    abuse, quotation, constant = map(float, model.coefficients)
    evidence = F.log1p(F.col("plain") + F.col("misspelled")) * abuse + F.log1p("quoted") * quotation + constant
    scored = found.withColumn("score", 1 / (1 + F.exp(-evidence)))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "plain", "misspelled", "quoted")
