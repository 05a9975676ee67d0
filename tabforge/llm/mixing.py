"""Mixing sources to target weights.

Each source's documents fall into blocks by a hash of their id.  A source gives
whole blocks, in a random order, up to its target; what it gives is its exact
quota.  A splitting tree deals the quotas out: at each node a multivariate
hypergeometric draw says how many blocks of each source go left, just as if all
blocks had been shuffled, and so on down to the shards.  Each shard then takes
its own stretch of each source's permuted blocks, and its documents are shuffled
inside the shard only.

The driver sees no rows.  Tables of blocks are bounded by ``BLOCKS`` a source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.session import shared_dir

#: Blocks of a source.  Small sources have blocks of one document.
BLOCKS = 2048
#: Weights that sources get in their order, over and over.
WEIGHTS = (3, 1, 2)
#: Share of all words that the mix takes, and how often it may repeat a source.
SHARE, REPEATS = 1.5, 2
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources go by code point, null last.  Their weights share out ``SHARE``
    times all words; none gets more than ``REPEATS`` times its own, and what is
    left over goes to the others by weight.  Filling sources in the order in
    which they reach their limit gives that end state in one pass.
    """
    weights = ", ".join(map(str, WEIGHTS))
    ranked = totals.select("source", "source_size", F.expr("row_number() over (order by source asc nulls last)").alias("n"))
    filled = ranked.selectExpr(
        "source", "source_size", "n", f"array({weights})[(n - 1) % {len(WEIGHTS)}] as weight", f"double({REPEATS} * source_size) as most"
    ).selectExpr(
        "*",
        f"({SHARE} * sum(source_size) over () - coalesce(sum(most) over (order by most / weight, n rows between unbounded preceding and 1 preceding), 0))"
        " / sum(weight) over (order by most / weight, n rows between current row and unbounded following) as level",
    )
    # The first source that stays under its limit has the highest level of all that do.
    return filled.selectExpr(
        "source", "source_size", "least(most, coalesce(max(if(most / weight > level, level, null)) over () * weight, most)) as target"
    )


def _taken_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """``source``, ``block`` and ``turn`` of the blocks that the mix takes.

    Goes through a source's blocks in random order, once for each repeat, and
    takes each that still fits.
    """
    turns = blocks.select("source", "target", "block", "words", F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1))).alias("turn"))
    queue = f"array_sort(collect_list(struct(turn, xxhash64(block, turn, {seed}) as place, block, words)))"
    taken = """
        aggregate(
            queue,
            named_struct('left', target, 'taken', cast(array() as array<struct<turn: int, block: int>>)),
            (so_far, next) -> if(
                next.words <= so_far.left,
                named_struct('left', so_far.left - next.words, 'taken', concat(so_far.taken, array(named_struct('turn', next.turn, 'block', next.block)))),
                so_far
            )
        ).taken"""
    return turns.groupBy("source", "target").agg(F.expr(queue).alias("queue")).selectExpr("source", f"inline({taken})")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked, if ``marked`` of ``total`` are.

    Inverts the distribution at ``chance``, between 0 and 1.  Weights are kept
    as logarithms relative to the largest, so they stay in range at any size.
    """

    def sample(v: Column) -> Column:
        least = F.greatest(F.lit(0).cast("long"), v.drawn + v.marked - v.total)
        most = F.least(v.marked, v.drawn)
        more = F.when(most > least, F.sequence(least + 1, most)).otherwise(F.array().cast("array<bigint>"))

        def after(weight: Column, k: Column) -> Column:
            return weight + F.ln((v.marked - k + 1) * (v.drawn - k + 1).cast("double")) - F.ln(k * (v.total - v.marked - v.drawn + k).cast("double"))

        def highest(so_far: Column, k: Column) -> Column:
            return _with(after(so_far.w, k), lambda w: F.struct(w.alias("w"), F.greatest(so_far.top, w).alias("top")))

        def choose(top: Column) -> Column:
            def add(so_far: Column, k: Column) -> Column:
                return _with(after(so_far.w, k), lambda w: F.struct(w.alias("w"), (so_far.sum + F.exp(w - top)).alias("sum")))

            def pick(goal: Column) -> Column:
                def go(so_far: Column, k: Column) -> Column:
                    return _with(
                        after(so_far.w, k),
                        lambda w: F.struct(w.alias("w"), (so_far.sum + F.exp(w - top)).alias("sum"), F.when(so_far.sum < goal, k).otherwise(so_far.k).alias("k")),
                    )

                first = F.struct(zero.alias("w"), F.exp(-top).alias("sum"), least.alias("k"))
                return F.aggregate(more, first, go).k

            return _with(F.aggregate(more, F.struct(zero.alias("w"), F.exp(-top).alias("sum")), add).sum * v.chance, pick)

        return _with(F.aggregate(more, F.struct(zero.alias("w"), zero.alias("top")), highest).top, choose)

    zero = F.lit(0.0)
    return _with(F.struct(total.alias("total"), marked.alias("marked"), drawn.alias("drawn"), chance.alias("chance")), sample)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard`` and its ``quotas``, from one row with an array of block counts.

    Shards get equal numbers of blocks, to within one for each level.
    """
    nodes = quotas.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    for _ in range(max(0, shards - 1).bit_length()):
        middle = F.expr("(low + high) div 2").cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x)
        half = F.round(total * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("long")

        def draw(so_far: Column, quota: Column) -> Column:
            chance = F.xxhash64("low", "high", F.size(so_far.left), F.lit(seed)).bitwiseAND((1 << 53) - 1) / float(1 << 53)
            count = hypergeometric(so_far.total, quota, so_far.half, chance)
            return _with(
                count,
                lambda n: F.struct(
                    (so_far.total - quota).alias("total"), (so_far.half - n).alias("half"), F.concat(so_far.left, F.array(n)).alias("left")
                ),
            )

        start = F.struct(total.alias("total"), half.alias("half"), F.array().cast("array<bigint>").alias("left"))
        drawn = nodes.select("low", "high", "quotas", middle.alias("middle"), F.aggregate("quotas", start, draw).left.alias("left"))
        nodes = drawn.select(
            F.explode(
                F.expr("""if(high - low < 2, array(named_struct('low', low, 'high', high, 'quotas', quotas)), array(
                    named_struct('low', low, 'high', middle, 'quotas', left),
                    named_struct('low', middle, 'high', high, 'quotas', zip_with(quotas, left, (a, b) -> a - b))))""")
            ).alias("node")
        ).select("node.*")
    return nodes.select(F.col("low").alias("shard"), "quotas")


def mix_sources(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
    shards: int = 64, seed: int = 17,
) -> DataFrame:
    """The ``keep`` columns of each row of ``docs``, and its part in the mix:
    ``size`` (words), ``source_size``, ``target`` and ``shards``, an array with
    the output shard of each copy that the mix takes, empty if none.

    A null text has no words.  Rows without a source are a source of their own,
    the last.  Rows without words are in the mix as often as their block.
    Repeated rows share a block and are taken alike.  The same input and seed
    give the same mix.  ``keep`` may not name a column that is added.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in keep)).alias("row"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.expr(f"cast(pmod(xxhash64(`{id_col}`, {seed}), {BLOCKS}) as int)").alias("block"),
    )
    if keep == (id_col,):  # with texts, counting words twice is cheaper than writing all rows
        rows = rows.checkpoint()
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size"))).checkpoint()
    same_source = F.expr("a.source <=> b.source")

    taken = _taken_blocks(blocks.alias("a").join(targets.alias("b"), same_source).select("a.*", "b.target"), seed)
    # Sources are numbered by their place in the array of quotas.
    dealt = taken.selectExpr(
        "source", "block", f"row_number() over (partition by source order by xxhash64(block, turn, {seed + 1}), block, turn) as place",
    ).checkpoint()
    counted = dealt.groupBy("source").count().selectExpr("source", "count", "row_number() over (order by source asc nulls last) - 1 as n").checkpoint()
    quotas = counted.agg(F.expr("transform(array_sort(collect_list(struct(n, count))), x -> x.count)").alias("quotas"))
    parts = (
        split_quotas(quotas, shards, seed)
        .select("shard", F.posexplode("quotas").alias("n", "quota"))
        .selectExpr("n", "shard", "quota", "sum(quota) over (partition by n order by shard) as until")
        .where("quota > 0")
        .selectExpr("n", "shard", "explode(sequence(until - quota + 1, until)) as place")
        .join(counted, "n")
    )
    copies = (
        dealt.alias("a").join(parts.alias("b"), same_source & F.expr("a.place = b.place"))
        .groupBy("a.source", "a.block").agg(F.sort_array(F.collect_list("b.shard")).alias("shards"))
    )
    planned = rows.alias("a").join(targets.alias("b"), same_source).select("a.*", "b.source_size", "b.target")
    return planned.alias("a").join(copies.alias("b"), same_source & F.expr("a.block = b.block"), "left").select(
        "a.row.*", "a.size", "a.source_size", "a.target", F.coalesce("b.shards", F.array().cast("array<int>")).alias("shards")
    )


def laid_out(mix: DataFrame, seed: int = 23) -> DataFrame:
    """The mix as it is read: one row per copy, shuffled inside its ``shard``.

    The order follows from whole rows and the number of the copy, so it is the same
    in every run; only copies of repeated rows stand together.  Shards are ranges of
    the output, so a large one spreads over several files.
    """
    copies = mix.select("*", F.posexplode("shards").alias("copy", "shard")).drop("shards")
    hashed = [c for c, kind in copies.dtypes if "map<" not in kind and "variant" not in kind]
    shuffled = copies.withColumn("order", F.xxhash64(*(F.col(f"`{c}`") for c in hashed), F.lit(seed)))
    return shuffled.repartitionByRange("shard", "order").sortWithinPartitions("shard", "order")
