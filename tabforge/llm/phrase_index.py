"""Finds the passages of a test set in training documents through an index of words.

Every place at which a document has a word of the test set is stored as a posting:
word, document and position.  A phrase is looked up from its rarest word on: each
posting of that word, moved back by the word's place in the phrase, says where the
phrase would begin.  The postings of the second rarest word must agree, and then
those of all other words.  So common words are only looked up where a phrase is
likely to stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.session import fresh_name, shared_dir, work_dir

#: A word, once A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Consecutive words that count as a copied passage.
WINDOW = 10
#: Rows of at most some 50 bytes that may be sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
POSTINGS = "term long, row long, pos int, doc struct<id: {kind}, n_words: int>"


def words_of(text: str) -> Column:
    """The words of a text in order; none if it is null."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.regexp_extract_all(F.translate(text, upper, lower), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _sized(rows: int) -> Callable[[DataFrame], DataFrame]:
    return F.broadcast if rows <= BROADCAST_ROWS else lambda df: df


def _stretches(rows: DataFrame, keys: list[str], at: str) -> DataFrame:
    """``keys``, ``first`` and ``last`` of each stretch of consecutive numbers ``at``."""
    columns = ", ".join(keys)
    numbered = rows.withColumn("stretch", F.expr(f"{at} - dense_rank() over (partition by {columns} order by {at})"))
    return numbered.groupBy(*keys, "stretch").agg(F.min(at).alias("first"), F.max(at).alias("last")).drop("stretch")


class PhraseIndex:
    """The words of a test set, and where documents have them.

    ``items`` are the test texts.  Those without an id or without words are never
    found; items that share an id are looked up apart and reported under that id.
    A null text has no words.  Rows of ``docs`` are kept apart even if they share
    an id or have none.  The index is written to the shared folder.
    """

    def __init__(
        self, docs: DataFrame, items: DataFrame, window: int = WINDOW,
        id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    ):
        self.window = window
        spark = docs.sparkSession
        shared_dir(spark)
        cut = items.where(F.col(item_col).isNotNull()).select(
            F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"), words_of(item_text_col).alias("words")
        )
        words = cut.select("item", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")).checkpoint()
        self._small = _sized(words.count())
        terms = words.select("word").distinct().withColumn("term", F.monotonically_increasing_id()).checkpoint()
        self.item_words = words.join(self._small(terms), "word").drop("word").checkpoint()

        texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words_of(text_col).alias("words"))
        placed = texts.select("row", "id", F.size("words").alias("n"), F.posexplode_outer("words").alias("pos", "word"))
        # The last word of each document is always kept, and carries its id and length.
        last = F.expr("pos is null or pos = n - 1")
        found = placed.join(self._small(terms), "word", "left").where(F.col("term").isNotNull() | last)
        path = work_dir(spark, "postings", fresh_name())
        found.select("term", "row", "pos", F.when(last, F.struct("id", F.col("n").alias("n_words"))).alias("doc")).write.parquet(path)
        kind = docs.select(id_col).schema[0].dataType.simpleString()
        stored = spark.read.schema(POSTINGS.format(kind=kind)).parquet(path)
        self.postings = stored.where("term is not null").select("term", "row", "pos")
        self.documents = stored.where("doc is not null").select("row", "doc.*")

    def _rarest_words(self) -> tuple[DataFrame, DataFrame]:
        """The rarest and the second rarest word of each window, with their places in the item.

        A window with a word that no document has is left out.
        """
        counts = self.postings.groupBy("term").agg(F.count("*").alias("n_postings"))
        starts = F.sequence(F.greatest(F.col("at") - self.window + 1, F.lit(0)), F.least("at", F.greatest(F.col("n") - self.window, F.lit(0))))
        inside = self.item_words.join(self._small(counts), "term", "left").select("*", F.explode(starts).alias("begin"))
        ranked = inside.selectExpr(
            "item", "begin", "term", "at",
            "row_number() over (partition by item, begin order by n_postings asc nulls first, at) as place",
            "count_if(n_postings is null) over (partition by item, begin) as absent", f"least(n, {self.window}) as length",
        ).where("absent = 0").checkpoint()
        # The second word of a window of one word is that word.
        return ranked.where("place = 1").drop("place", "absent", "length"), ranked.where("place = least(2, length)").drop("place", "absent")

    def matches(self, slop: int = 0) -> DataFrame:
        """Stretches of items that stand in documents: ``row``, ``item_id``, the
        number ``first`` of the stretch's first word in the item and ``last`` of its
        last, and ``shift``, to be added for their numbers in the document.

        A stretch has at least a window's words, or is a whole shorter item.  With a
        ``slop``, each word may stand up to that many words before or after its place
        relative to the rarest word, so that changed or swapped words in between do
        not hide a passage.
        """
        first, second = self._rarest_words()

        def near(place: str) -> Column:
            return F.explode(F.sequence(F.expr(place) - slop, F.expr(place) + slop)) if slop else F.expr(place)

        begun = self.postings.join(self._small(first), "term").selectExpr("row", "item", "begin", "pos - at as shift")
        expected = begun.join(self._small(second), ["item", "begin"]).select("row", "item", "begin", "shift", "length", "term", near("shift + at").alias("pos"))
        seconds = self.postings.join(self._small(second.select("term").distinct()), "term", "left_semi")
        likely = expected.join(seconds, ["row", "term", "pos"]).select("row", "item", "shift", "length", "begin")
        likely = _stretches(likely, ["row", "item", "shift", "length"], "begin").checkpoint()

        rows = likely.select("row").distinct()
        postings = self.postings.join(_sized(rows.count())(rows), "row", "left_semi")
        wanted = likely.select("row", "item", "shift", "length", F.expr("explode(sequence(first, last + length - 1))").alias("at"))
        words = self.item_words.select("item", "item_id", "at", "term")
        wanted = wanted.join(self._small(words), ["item", "at"]).select("row", "item", "item_id", "shift", "length", "at", "term", near("shift + at").alias("pos"))
        found = _stretches(wanted.join(postings, ["row", "term", "pos"]), ["row", "item", "item_id", "shift", "length"], "at")
        return found.where("last - first + 1 >= length").select("row", "item_id", "first", "last", "shift")


def copied_passages(index: PhraseIndex) -> DataFrame:
    """For each document: ``id``, ``n_words``, ``hit``, the numbers of its words inside
    copied passages, and ``items``, the sorted ids of the test texts these come from.

    Both are empty if there are none.
    """
    hits = index.matches().groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(first + shift, last + shift)"))))).alias("hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    return index.documents.join(hits, "row", "left").select(
        "id", "n_words", F.expr("coalesce(hit, array())").alias("hit"), F.expr("coalesce(items, array())").alias("items")
    )
