"""A hash tree over the rows of a table, with a proof for each row.

Rows become leaves, grouped into subtrees; the subtrees' roots are the leaves
of one more tree, whose root names the whole dataset.  A level is built by a
pivot: conditional aggregates spread the children of a parent over one column
per slot, the columns' concatenation is hashed, and what remains without a
child's own slot are its siblings.  One pivot holds several levels, so a tree
over a billion rows takes eight of them, and no task ever sees a whole subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored
from strata.llm.places import numbered

#: Most slots of one pivot.
SLOTS = 16


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each written with its length, so that no two
    rows are written alike; NULL is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def refold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def merkle_proofs(rows: DataFrame, *, leaf: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``.

    ``leaf`` names a column of digests.  Rows of equal ``group`` (NULL is a
    group) form a subtree with leaves by ascending ``order``, ties by digest.
    While a tree has several nodes, each run of ``fanout`` neighbours, the last
    one shorter, becomes their hash.  Subtrees follow by ascending group, NULL
    first.  ``path`` lists, from the leaf up, the concatenated siblings to the
    ``left`` and ``right``.  Input columns named like the three are replaced;
    an empty table stays empty.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    nodes = rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(leaf).alias("node"), F.col(order).alias("by"))
    leaves = numbered(nodes, ["by", "node"], ("tree",)).drop("by")
    levels, subroots = _grow(leaves.select("tree", "place", "total", "node"), fanout)

    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("subtree"), "node"), ["subtree"], ("tree",))
    top_levels, top = _grow(tops.drop("subtree"), fanout)
    root = top.first()
    start = top.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = _with_paths(tops, top_levels, start, fanout)

    found = _with_paths(leaves, levels, tops.select(F.col("subtree").alias("tree"), "path"), fanout)
    named = found.join(subroots.select("tree", F.col("node").alias("subroot")), "tree")
    return named.select("row.*", "subroot", F.lit(root and root["node"]).cast("string").alias("root"), "path")


def _depth(fanout: int) -> int:
    """Levels of a tree that fit one pivot."""
    depth = 1
    while fanout ** (depth + 1) <= SLOTS:
        depth += 1
    return depth


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Pivots from the leaves up, and each tree's root as ``tree, node``."""
    pivots, slots = [], fanout ** _depth(fanout)
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        pivots.append(stored(_pivot(nodes, fanout), "tree-levels"))
        top = F.col(f"level{_depth(fanout)}")[0]
        nodes = pivots[-1].select("tree", "place", F.ceil(F.col("total") / slots).alias("total"), top.alias("node"))
        most = -(-most // slots)
    return pivots, nodes.select("tree", "node")


def _pivot(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per group of neighbours: its nodes on each level, as arrays."""
    depth = _depth(fanout)
    slots = fanout**depth
    level = [f"s{k}" for k in range(slots)]
    spread = [F.expr(f"max(if(place % {slots} = {k}, node, NULL)) AS s{k}") for k in range(slots)]
    wide = nodes.groupBy("tree", "total", F.expr(f"place div {slots} AS place")).agg(*spread)
    levels = [level]
    for height in range(depth):
        runs = {f"h{height}_{k}": level[k * fanout : (k + 1) * fanout] for k in range(len(level) // fanout)}
        # A missing run stays missing, and a tree of one node is finished.
        parents = [f"if({run[0]} IS NULL OR total <= {fanout**height}, {run[0]}, sha2(concat_ws('', {', '.join(run)}), 256)) AS {p}" for p, run in runs.items()]
        wide = wide.selectExpr("*", *parents)
        level = list(runs)
        levels.append(level)
    return wide.selectExpr("tree", "total", "place", *[f"array({', '.join(names)}) AS level{i}" for i, names in enumerate(levels)])


def _with_paths(nodes: DataFrame, pivots: list[DataFrame], start: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the path from each to its tree's root, whose own path, on to
    a greater tree, is in ``start`` as ``tree, path``."""
    if not pivots:
        return nodes.join(start, "tree")
    slots, above = fanout ** _depth(fanout), pivots[-1].join(start, "tree")
    for rows in [*reversed(pivots[:-1]), nodes]:
        levels = [f"level{i}" for i in range(_depth(fanout))]
        parents = above.selectExpr("tree AS _tree", "place AS _place", f"struct(total, path, {', '.join(levels)}) AS _above")
        below = rows.join(parents, F.expr(f"tree = _tree AND place div {slots} = _place"))
        steps = ", ".join(_beside(height, fanout) for height in range(len(levels)))
        path = F.expr(f"concat(filter(array({steps}), step -> step IS NOT NULL), _above.path)")
        above = below.withColumn("path", path).drop("_tree", "_place", "_above")
    return above


def _beside(height: int, fanout: int) -> str:
    """Siblings of the ancestor that a node has so many levels up in its pivot."""
    level, at = f"_above.level{height}", f"cast(place % {fanout ** _depth(fanout)} div {fanout**height} AS int)"
    left = f"array_join(slice({level}, {at} - {at} % {fanout} + 1, {at} % {fanout}), '')"
    right = f"array_join(slice({level}, {at} + 2, {fanout - 1} - {at} % {fanout}), '')"
    return f"if(_above.total > {fanout**height}, named_struct('left', {left}, 'right', {right}), NULL)"
