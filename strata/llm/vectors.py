"""Nearest vectors by cosine, through small-world graphs.

Equal vectors are one node.  Nodes are dealt by hash to shards of bounded
size; each shard holds a hierarchical navigable small-world graph as flat
arrays: upper layers with ever fewer nodes lead towards a query, the lowest
one holds every node.  Queries search each shard, all of a block in step, and
the shards' best are merged after their cosines are taken anew in double
precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

#: Distinct vectors of one shard, and queries that search it in step.
SHARD_NODES, BLOCK_QUERIES = 5_000, 1_000
#: Links of a node in the lowest layer; the share of nodes that rise a layer.
LINKS, RISE = 24, 1 / 16
#: Nodes a search keeps in view.
BREADTH = 64


def usable(vector: str | Column) -> Column:
    """Whether a vector can be compared: finite numbers, not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def build_layer(units: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each node as a flat table, -1 where there are fewer.

    Half of the places go to near nodes that lie closer to the node than to any
    neighbour chosen before, which keeps ways open to other regions; links
    point both ways as far as there is room.
    """
    n = len(units)
    pool = min(n - 1, 2 * links)
    table = np.full((n, 2 * links), -1, dtype=np.int32)
    if pool < 1:
        return table
    for at in range(0, n, 1_000):
        near = units[at : at + 1_000] @ units.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        best = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        order = np.argsort(-np.take_along_axis(near, best, axis=1), axis=1)
        best = np.take_along_axis(best, order, axis=1)
        own = np.take_along_axis(near, best, axis=1)
        among = np.einsum("qid,qjd->qij", units[best], units[best])
        chosen = np.zeros(best.shape, dtype=bool)
        for i in range(pool):
            shadowed = ((among[:, i, :] > own[:, i, None]) & chosen).any(axis=1)
            chosen[:, i] = ~shadowed & (chosen.sum(axis=1) < links)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
        table[at : at + len(near), : rank.shape[1]] = np.take_along_axis(best, rank, axis=1)
    source = np.repeat(np.arange(n), links)
    target = table[:, :links].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < links
    table[target[fits], links + place[fits]] = source[fits]
    return table


def build_graph(units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top: the nodes of each and their neighbours in it."""
    height = np.floor(np.log(1 - np.random.default_rng(len(units)).random(len(units))) / np.log(RISE)).astype(int)
    height[0] = height.max()
    layers = []
    for level in range(height.max(), -1, -1):
        nodes = np.flatnonzero(height >= level)
        layers.append((nodes.astype(np.int32), build_layer(units[nodes], LINKS)))
    return layers


def search_layer(units: np.ndarray, table: np.ndarray, queries: np.ndarray, entry: np.ndarray, breadth: int) -> np.ndarray:
    """For each query, the nearest nodes found from its entry nodes, nearest first."""
    n_queries, breadth = len(queries), min(breadth, len(units))
    lanes = np.arange(n_queries)[:, None]
    seen = np.zeros((n_queries, len(units) + 1), dtype=bool)  # the last place stands for -1
    seen[:, -1] = True
    view = np.full((n_queries, breadth), -1, dtype=np.int64)
    view[:, : entry.shape[1]] = entry
    near = np.where(view >= 0, np.einsum("qd,qkd->qk", queries, units[view]), -np.inf)
    seen[lanes, view] = True
    opened = view < 0
    while True:
        pick = np.where(opened, -np.inf, near).argmax(axis=1)
        live = np.flatnonzero(~opened[np.arange(n_queries), pick])
        if not len(live):
            return np.take_along_axis(view, np.argsort(-near, axis=1), axis=1)
        opened[live, pick[live]] = True
        step = table[view[live, pick[live]]].astype(np.int64)
        step = np.where(seen[live[:, None], step], -1, step)
        seen[live[:, None], step] = True
        reach = np.where(step >= 0, np.einsum("qd,qkd->qk", queries[live], units[step]), -np.inf)
        # A node can stand in both halves of a row of the table; it enters once.
        order = np.argsort(step, axis=1, kind="stable")
        sorted_ = np.take_along_axis(step, order, axis=1)
        again = np.zeros_like(sorted_, dtype=bool)
        again[:, 1:] = sorted_[:, 1:] == sorted_[:, :-1]
        reach[np.arange(len(live))[:, None], order] = np.where(again, -np.inf, np.take_along_axis(reach, order, axis=1))
        both, score = np.concatenate((view[live], step), axis=1), np.concatenate((near[live], reach), axis=1)
        shut = np.concatenate((opened[live], reach == -np.inf), axis=1)
        top = np.argpartition(-score, breadth - 1, axis=1)[:, :breadth]
        view[live], near[live], opened[live] = (np.take_along_axis(x, top, axis=1) for x in (both, score, shut))


def search_graph(units: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, breadth: int) -> np.ndarray:
    """Nodes near each query: down the layers by the best node, then in breadth."""
    at = np.full((len(queries), 1), layers[0][0][0])
    for level, (nodes, table) in enumerate(layers):
        lowest = level == len(layers) - 1
        found = search_layer(units[nodes], table, queries, np.searchsorted(nodes, at), breadth if lowest else 4)
        at = np.where(found >= 0, nodes[found], -1)[:, : None if lowest else 1]
    return at


def nearest_vectors(vectors: DataFrame, queries: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of each query row.

    ``queries`` picks the rows that ask; every usable row can be found.
    ``score`` is the cosine in double precision; ties go to the smaller id.
    Rows without an id or with a vector that is NULL, zero or not finite take
    no part; vectors meet only those of their own length.
    """
    rows = vectors.where(usable(vector_col) & F.col(id_col).isNotNull())
    asked = rows.where(queries).select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    # Of equal vectors, no query can name more than the first k + 1.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = stored(nodes.withColumn("dims", F.size("vector")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_NODES))

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"])
        units = (vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
        layers = build_graph(units)
        ids = rows["ids"].tolist()
        return pd.DataFrame(
            {
                "dims": key[0], "shard": key[1], "vectors": [vectors.tobytes()], "units": [units.tobytes()],
                "ids": [np.concatenate(ids).astype("<i8").tobytes()], "id_ends": [np.cumsum([len(i) for i in ids]).astype("<i8").tobytes()],
                "nodes": [[n.tobytes() for n, _ in layers]], "links": [[t.tobytes() for _, t in layers]],
            }
        )

    schema = "dims int, shard int, vectors binary, units binary, ids binary, id_ends binary, nodes array<binary>, links array<binary>"
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    graphs = stored(nodes.withColumn("shard", shard).groupBy("dims", "shard").applyInPandas(index, schema), "graphs")

    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    block, every = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = asked.select("query_id", "vector", F.size("vector").alias("dims"), block.alias("block"), every(shards).alias("shard"))

    def search(key: tuple, graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if not len(graph) or not len(asked):
            return pd.DataFrame({n: [] for n in names})
        g, dims = graph.iloc[0], key[0]
        vectors, units = np.frombuffer(g.vectors).reshape(-1, dims), np.frombuffer(g.units, np.float32).reshape(-1, dims)
        layers = [(np.frombuffer(n, np.int32), np.frombuffer(t, np.int32).reshape(-1, 2 * LINKS)) for n, t in zip(g.nodes, g.links)]
        ids, ends = np.frombuffer(g.ids, "<i8"), np.frombuffer(g.id_ends, "<i8")
        wanted = np.stack(asked["vector"])
        scaled = wanted / np.abs(wanted).max(axis=1, keepdims=True)
        found = search_graph(units, layers, (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32), BREADTH)
        out = []
        for query_id, vector, near in zip(asked["query_id"], wanted, found):
            near = near[near >= 0]
            score = cosine(vector, vectors[near])
            best = [(-s, int(i)) for s, v in zip(score, near) for i in ids[ends[v - 1] if v else 0 : ends[v]] if i != query_id]
            out += [(query_id, i, -s) for s, i in sorted(best)[:k]]
        return pd.DataFrame(out, columns=names)

    near = (
        graphs.withColumn("block", every(blocks))
        .groupBy("dims", "shard", "block")
        .cogroup(asking.groupBy("dims", "shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def cosine(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of one vector and others, in double precision."""
    return (others * vector).sum(axis=1) / (np.sqrt((others * others).sum(axis=1)) * np.sqrt((vector * vector).sum()))
