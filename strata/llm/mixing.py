"""Mixing sources to target weights.

Every source's documents are dealt by hash into blocks, about as many blocks
as each block has documents, and a few blocks make a cell.  A source's target
decides how often each cell is drawn; in the one cell where the target falls,
the last draw takes only the documents that fill the remaining words, and
later cells give the documents that still fit.  The draws are then spread over the output
shards by a splitting tree: each node halves its per-source block quotas with
a multivariate hypergeometric draw, so every shard receives an exact, random
and disjoint share of each source, and orders it on its own.

Only tables of sources and blocks are ever sorted as a whole; a source that
holds a third of all rows is spread over its many blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored, unused_name, word_count

#: Blocks of one cell; more let a source come nearer to its target.
CELL_BLOCKS = 8


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target words per source from ``source, source_size``.

    Weights are dealt to sources in code point order (NULL last), repeating.
    Together the targets share the total size; one stops at ``max_repeats``
    times its source's size and the excess is shared again by weight.  Sources
    are visited by how soon they reach that ceiling, so those that do are the
    first ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ceiling = F.col("source_size") * float(max_repeats)
    full_at = Window.orderBy("reach", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, onward = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("ceiling", ceiling)
        .withColumn("reach", F.col("ceiling") / F.col("weight"))
        .withColumn(
            "capped",
            F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)) + F.col("reach") * F.sum("weight").over(onward)
            <= F.sum("source_size").over(everything),
        )
        .withColumn("open_words", F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("ceiling")).otherwise(0.0)).over(everything))
        .withColumn("open_weight", F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything))
        .select(
            "source",
            "source_size",
            *[c for c in sizes.columns if c not in ("source", "source_size")],
            F.when(F.col("capped"), F.col("ceiling")).otherwise(F.col("open_words") * F.col("weight") / F.col("open_weight")).alias("target"),
        )
    )


def _chance(*parts: Column) -> Column:
    """A repeatable uniform number in [0, 1) for the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _split(nodes: DataFrame, level: int, seed: int) -> DataFrame:
    """Halve every node's quotas between two children.

    Blocks are drawn one by one without replacement, source after source, so
    the left child's counts follow the multivariate hypergeometric law.
    """

    def draw(state: Column, item: Column) -> Column:
        one = F.aggregate(
            F.sequence(F.lit(1), item["quota"].cast("int")),
            F.struct(state["need"].alias("need"), state["rest"].alias("rest")),
            lambda s, i: F.struct(
                (s["need"] - F.when(_chance(F.lit(seed), F.lit(level), F.col("node"), item["source_no"], i) * s["rest"] < s["need"], 1).otherwise(0)).alias("need"),
                (s["rest"] - 1).alias("rest"),
            ),
        )
        return F.struct(
            one["need"].alias("need"),
            one["rest"].alias("rest"),
            F.concat(state["taken"], F.array(state["need"] - one["need"])).alias("taken"),
        )

    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, x: n + x["quota"])
    start = F.struct(
        F.floor(F.col("total") / 2).cast("long").alias("need"), F.col("total").alias("rest"), F.array().cast("array<bigint>").alias("taken")
    )
    left = F.filter(F.zip_with("quotas", "taken", lambda q, t: F.struct(q["source_no"].alias("source_no"), t.alias("quota"))), lambda x: x["quota"] > 0)
    right = F.filter(
        F.zip_with("quotas", "taken", lambda q, t: F.struct(q["source_no"].alias("source_no"), (q["quota"] - t).alias("quota"))), lambda x: x["quota"] > 0
    )
    return (
        nodes.withColumn("total", total)
        .withColumn("taken", F.aggregate("quotas", start, draw)["taken"])
        .select(F.explode(F.array(F.struct((F.col("node") * 2).alias("node"), left.alias("quotas")), F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))).alias("child"))
        .select("child.*")
    )


def _shards_of_draws(draws: DataFrame, depth: int, seed: int) -> DataFrame:
    """Give each draw of a block (``source_no, block, copy``) its output shard."""
    quotas = draws.groupBy("source_no").agg(F.count(F.lit(1)).alias("quota"))
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "quota"))).alias("quotas")).select(F.lit(0).cast("long").alias("node"), "quotas")
    for level in range(depth):
        nodes = _split(nodes, level, seed)
    share = nodes.select(F.col("node").cast("int").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")
    end = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    seats = share.withColumn("end", end).select("source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("seat"))
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block", "copy"), "block", "copy")
    return draws.withColumn("seat", F.row_number().over(order).cast("long")).join(seats, ["source_no", "seat"]).drop("seat")


def mixture(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    shard_words: int = 1 << 22,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with one more column that says how the mix uses each row.

    The column (``mix``, lengthened if taken) is a struct: ``size`` in words,
    ``source_size``, ``target`` of its source and ``shards``, the output shard
    of every copy (empty: not taken; at most ``max_repeats`` entries; shards are a
    power of two in number and hold about ``shard_words`` words).  Whole documents are taken, chosen by hash,
    so reruns agree.  NULL is a source of its own, NULL texts have size 0, and
    rows equal in id and text are taken or left together.
    """
    name = unused_name(docs, "mix")
    mark = F.struct(
        F.col(source_col).cast("string").alias("source"),
        word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("ticket"),
    )
    sized = stored(docs.select(mark.alias("m")).select("m.*"), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count(F.lit(1)))).alias("n_blocks"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(
        source_targets(totals, weights, max_repeats)
        .withColumn("rounds", rounds.cast("int"))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
        "mix-sources",
    )
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    depth = max(0, int(words // shard_words)).bit_length()
    block = F.pmod("ticket", "n_blocks").cast("int")
    here = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    placed = here.select("source_no", block.alias("block"), F.floor(block / CELL_BLOCKS).cast("int").alias("cell"), "ticket", "size", "rounds", "rest")

    # How often each cell is drawn, and the one cell in which the target falls.
    shuffled = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "cell"), "cell")
    cells = (
        placed.groupBy("source_no", "cell", "rounds", "rest")
        .agg(F.sum("size").alias("words"), F.collect_set("block").alias("blocks"))
        .withColumn("upto", F.sum("words").over(shuffled))
        .withColumn("turn", F.row_number().over(shuffled))
        .withColumn("room", F.col("rest") - (F.col("upto") - F.col("words")))
        .withColumn("cut", (F.col("room") > 0) & (F.col("room") < F.col("words")))
        .withColumn("copies", F.col("rounds") + F.when((F.col("room") > 0) & (F.col("words") > 0), 1).otherwise(0))
    )
    cells = stored(cells.select("source_no", "cell", "turn", "blocks", "room", "cut", "copies"), "mix-cells")

    # Take documents in hash order until one does not fit, then any that still do.
    def fill(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["room"] + F.lit(0.5)
        straight = fits & (F.size(state["more"]) == 0) & ~state["skipped"]
        return F.struct(
            F.when(fits, state["room"] - doc["size"]).otherwise(state["room"]).alias("room"),
            (state["skipped"] | ~fits).alias("skipped"),
            F.when(straight, doc["ticket"]).otherwise(state["upto"]).alias("upto"),
            F.when(fits & ~straight, F.concat(state["more"], F.array(doc["ticket"]))).otherwise(state["more"]).alias("more"),
        )

    start = F.struct(F.col("room"), F.lit(False).alias("skipped"), F.lit(None).cast("long").alias("upto"), F.array().cast("array<bigint>").alias("more"))

    def filled(cut: DataFrame) -> DataFrame:
        cell = ["source_no", "cell", "turn", "most", "room"]
        return (
            placed.join(cut.select(*cell), ["source_no", "cell"])
            .where("size <= most")
            .groupBy(*cell, "ticket")
            .agg(F.sum("size").alias("size"))
            .groupBy(*cell)
            .agg(F.array_sort(F.collect_list(F.struct("ticket", "size"))).alias("docs"))
            .withColumn("part", F.aggregate("docs", start, fill))
            .select("source_no", "cell", "turn", F.struct("most", "part.upto", "part.more").alias("part"), F.col("part.room").alias("left"))
        )

    # Room left after a cell goes to later cells, to documents that fit it, until none does.
    any_size = F.lit((1 << 63) - 1)
    last = stored(filled(cells.where("cut").withColumn("most", any_size)), "mix-parts")
    parts, extra = last.select("source_no", "cell", "part", F.lit(0).alias("extra")), F.lit(1).alias("extra")
    in_turn = Window.partitionBy("source_no").orderBy("turn")
    while not (unfilled := last.where("left >= 0.5")).isEmpty():
        unfilled = unfilled.select("source_no", F.col("turn").alias("after"), "left", F.floor(F.col("left") + 0.5).alias("most"))
        later = (
            placed.join(cells.select("source_no", "cell", "turn"), ["source_no", "cell"])
            .join(unfilled, "source_no")
            .where("turn > after AND size BETWEEN 1 AND most")
            .groupBy("source_no", "cell", "turn", "left", "most")
            .agg(F.sum("size").alias("words"))
            .withColumn("room", F.col("left") - (F.sum("words").over(in_turn) - F.col("words")))
            .where("room >= 0.5")
        )
        later = stored(later, "mix-later")
        everything = F.struct("most", any_size.alias("upto"), F.array().cast("array<bigint>").alias("more")).alias("part")
        last = stored(filled(later.where("words > room + 0.5")), "mix-parts")
        parts = parts.union(later.where("words <= room + 0.5").select("source_no", "cell", everything, extra)).union(last.select("source_no", "cell", "part", extra))
    parts = stored(parts, "mix-parts")
    drawn = cells.join(parts.select("source_no", "cell", "extra"), ["source_no", "cell"], "left").withColumn("copies", F.col("copies") + F.coalesce("extra", F.lit(0)))
    draws = drawn.where("copies > 0").select("source_no", F.explode("blocks").alias("block"), "copies")
    draws = draws.select("source_no", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    seated = (
        _shards_of_draws(draws, depth, seed)
        .groupBy("source_no", "block")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("shards"))
        .withColumn("cell", F.floor(F.col("block") / CELL_BLOCKS).cast("int"))
    )
    used = stored(seated.join(parts, ["source_no", "cell"], "left"), "mix-draws")

    s, b = unused_name(docs, "_s"), unused_name(docs, "_b")
    inner, outer = F.col(f"{name}.ticket"), sources.select(F.struct(*sources.columns).alias(s))
    marked = docs.withColumn(name, mark)
    joined = marked.join(outer, F.col(f"{name}.source").eqNullSafe(F.col(f"{s}.source")), "left").join(
        used.select(F.struct(*used.columns).alias(b)),
        (F.col(f"{b}.source_no") == F.col(f"{s}.source_no")) & (F.col(f"{b}.block") == F.pmod(inner, F.col(f"{s}.n_blocks")).cast("int")),
        "left",
    )
    part = F.col(f"{b}.part")
    whole = part.isNull() | F.coalesce((inner <= part["upto"]) & (F.col(f"{name}.size") <= part["most"]), F.lit(False)) | F.array_contains(part["more"], inner)
    shards = F.when(whole, F.col(f"{b}.shards")).otherwise(F.slice(f"{b}.shards", 1, F.greatest(F.size(f"{b}.shards") - 1, F.lit(0))))
    return joined.withColumn(
        name,
        F.struct(
            F.col(f"{name}.size").alias("size"),
            F.col(f"{s}.source_size").alias("source_size"),
            F.col(f"{s}.target").alias("target"),
            F.coalesce(shards, F.array().cast("array<int>")).alias("shards"),
            inner.alias("ticket"),
        ),
    ).select(*docs.columns, name)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as it was drawn, dealt to its
    shards and shuffled inside them.  Columns are those of ``docs``; options
    are those of :func:`mixture`."""
    plan = mixture(docs, **options)
    mix = plan.columns[-1]
    shard, turn = unused_name(plan, "shard"), unused_name(plan, "turn")
    return (
        plan.select("*", F.posexplode(f"{mix}.shards").alias(turn, shard))
        .repartition(shard)
        .sortWithinPartitions(shard, F.xxhash64(F.col(f"{mix}.ticket"), F.col(turn)))
        .select(*docs.columns)
    )
