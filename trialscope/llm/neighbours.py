"""Nearest neighbours by cosine, with distances that are given up early.

Vectors are scaled to length one and turned by a random rotation, and each joins
the list of its nearest centre.  A query first looks into its nearest list; the
distance of the neighbours found there then limits the search in further lists, and
those whose members must all be farther away are skipped.  A list is scanned for
many queries at once.  Distances grow over blocks of columns: a rotated vector's
first columns are a random projection, so a hypothesis test on the partial distance
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations", SIGMOD 2023) gives up
candidates after each block.  Survivors are ranked by their exact cosine.

Centres are fitted on a bounded sample; every vector is indexed.  Long lists are
cut into chunks and their queries into groups, so one popular vector or centre
never makes a large task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.executors import send_package
from trialscope.storage import cut_lineage

#: Vectors that the centres are fitted on, at most about this many.
FIT_ROWS = 20_000
MAX_LISTS = 4096
#: A query looks into this share of all lists, at least ``MIN_PROBES`` of them.  Vectors that hardly cluster need many
#: lists for a recall above 0.95; the tests on partial distances keep them cheap.  Well clustered ones need far fewer.
PROBED_SHARE, MIN_PROBES = 0.7, 32
CHUNK_ROWS = 4096
#: Columns whose distances are added between two tests.
BLOCK_COLUMNS = 16
#: Tolerance of the test; at 2.1 it drops a true neighbour in well under one of a hundred cases.
SLACK = 2.1
#: Below this share of candidates, they are measured one by one.
FEW_LEFT = 0.1
#: Queries times components of all rows that are scanned at a time, which bounds the memory even if all are equal.
SCAN_CELLS = 1 << 23


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null, empty nor zero, and all its components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))).astype(np.float32)


def fit_centres(vectors: np.ndarray, lists: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Centres of unit vectors by spherical k-means."""
    random = np.random.default_rng(seed)
    centres = vectors[random.choice(len(vectors), min(lists, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-6, sums / np.maximum(size, 1e-6), centres)
    return centres.astype(np.float32)


def reachable(distances: np.ndarray, radii: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Which lists can hold a row within each query's limit, a squared distance.

    ``distances`` lead from queries to centres, ``radii`` from each centre to its farthest row.
    """
    return distances - radii <= np.sqrt(limits)[:, None] + 1e-4


def squares(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The squared distance of every query to every row."""
    return (queries ** 2).sum(axis=1)[:, None] + (rows ** 2).sum(axis=1) - 2 * (queries @ rows.T)


def places(groups: np.ndarray) -> np.ndarray:
    """The place of each entry in its group, from 0; ``groups`` is sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def scan(queries: np.ndarray, rows: np.ndarray, wanted: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of rotated queries and, beside each, of a row that may be among as many nearest ones as the query wants.

    Rows beyond a query's limit, a squared distance, are left out.  While most
    candidates are left, a block of columns is one matrix product for all of them;
    after that only those left are measured.
    """
    columns = rows.shape[1]
    # A first limit: the wanted neighbour among a few rows, measured in full.
    few = rows[:4 * wanted.max()]
    measured = np.sort(squares(queries, few), axis=1)[np.arange(len(queries)), np.minimum(wanted, len(few)) - 1]
    limits = np.where(wanted <= len(few), np.minimum(limits, measured), limits).astype(np.float32)
    distance, pairs = np.zeros((len(queries), len(rows)), np.float32), None
    for start in range(0, columns, BLOCK_COLUMNS):
        stop = min(start + BLOCK_COLUMNS, columns)
        # The last test is on whole distances and only allows for rounding.
        share = stop / columns * (1 + SLACK / sqrt(stop)) ** 2 if stop < columns else 1.0
        allowed = limits * share * (1 + 1e-5) + 1e-5
        if pairs is None:
            distance += squares(queries[:, start:stop], rows[:, start:stop])
            near = distance <= allowed[:, None]
            if stop < columns and near.mean() > FEW_LEFT:
                distance[~near] = np.inf
                continue
            pairs = np.nonzero(near)
            distance = distance[pairs]
        else:
            query, row = pairs
            distance += ((rows[row, start:stop] - queries[query, start:stop]) ** 2).sum(axis=1)
            near = distance <= allowed[query]
            pairs, distance = (query[near], row[near]), distance[near]
    order = np.lexsort((distance, pairs[0]))
    query, row, distance = pairs[0][order], pairs[1][order], distance[order]
    last = places(query) == wanted[query] - 1
    farthest = np.full(len(queries), np.inf)
    farthest[query[last]] = distance[last]
    near = distance <= farthest[query] * (1 + 1e-5) + 1e-5
    return query[near], row[near]


def cosines(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of each vector to the one in the same place, in double precision; equal vectors give equal values."""
    return (some * others).sum(axis=1) / (np.sqrt((some * some).sum(axis=1)) * np.sqrt((others * others).sum(axis=1)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
            seed: int = 42) -> DataFrame:
    """The ``k`` rows most similar to each query: ``query_id, rank, vec_id, score``.

    ``is_query`` chooses the queries among the rows of ``vectors``; a query is no
    neighbour of its own.  ``score`` is the exact cosine; of equal scores the smaller
    id comes first.  Vectors without a direction take no part, nor do those of
    another length than most, nor rows without an id.
    """
    spark = vectors.sparkSession
    send_package(spark)
    schema = "query_id long, vec_id long, score double"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    columns, n = length
    rows = rows.where(F.size("vector") == columns)
    lists = min(MAX_LISTS, max(1, isqrt(n)))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(ceil(n / FIT_ROWS))) == 0)
    sample = chosen.select("vector").limit(2 * FIT_ROWS).toArrow()
    turn = rotation(columns, seed)
    fitted = _unit(_matrix(sample["vector"])) if len(sample) else np.eye(1, columns, dtype=np.float32)
    centres = fit_centres(fitted @ turn, lists, seed)
    probes = min(len(centres), max(MIN_PROBES, ceil(PROBED_SHARE * len(centres))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned = _unit(_matrix(batch.column("vector"))) @ turn
                near = (turned @ centres.T).argmax(axis=1)
                away = np.linalg.norm(turned - centres[near], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(away.astype(np.float64))],
                                                 ["vec_id", "vector", "is_query", "list", "away"])

    kind = rows.schema["vector"].dataType.simpleString()
    indexed = cut_lineage(rows.mapInArrow(assign, f"vec_id long, vector {kind}, is_query boolean, list int, away double"))
    # At most MAX_LISTS numbers: the farthest row of each list, and into how many chunks the list is cut.
    lists_ = indexed.groupBy("list").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    radii = np.full(len(centres), -np.inf)
    for row in lists_.collect():
        radii[row["list"]] = row["radius"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned, limits = _unit(_matrix(batch.column("query"))) @ turn, batch.column("max_distance").to_numpy()
                closeness = turned @ centres.T
                near = np.zeros(closeness.shape, bool)
                np.put_along_axis(near, np.argpartition(-closeness, probes - 1, axis=1)[:, :probes], True, axis=1)
                # Centres are not quite of length one.
                distances = np.sqrt(np.maximum(1 + (centres ** 2).sum(axis=1) - 2 * closeness, 0))
                near &= reachable(distances, radii, limits)
                near[np.arange(len(batch)), batch.column("list").to_numpy()] = False  # seen already
                ends = np.append(0, np.cumsum(near.sum(axis=1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.ListArray.from_arrays(ends, pa.array(np.nonzero(near)[1].astype(np.int32)))],
                                                 ["query_id", "query", "max_distance", "lists"])

    def search(asking: pa.Table, base: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(asking) and len(base):
            own, vectors_, ids = _matrix(asking["query"]), _matrix(base["vector"]), base["vec_id"].to_numpy()
            numbers, limits, ordered = asking["query_id"].to_numpy(), asking["max_distance"].to_numpy(), np.sort(ids)
            # The query's own rows come on top.
            wanted = k + np.searchsorted(ordered, numbers, "right") - np.searchsorted(ordered, numbers)
            turned, base_turned = _unit(own) @ turn, _unit(vectors_) @ turn
            step = max(1, SCAN_CELLS // vectors_.size)
            for start in range(0, len(own), step):
                part = slice(start, start + step)
                query, row = scan(turned[part], base_turned, wanted[part], limits[part])
                other = ids[row] != numbers[part][query]
                query, row = query[other], row[other]
                scores = cosines(vectors_[row], own[part][query])
                order = np.lexsort((ids[row], -scores, query))
                best = order[places(query[order]) < k]
                found.append((numbers[part][query[best]], ids[row[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def searched(asked: DataFrame) -> DataFrame:
        """What the queries ``query_id, query, max_distance`` find in their ``list``."""
        groups = asked.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("groups"))
        cuts = F.broadcast(lists_.join(groups, "list"))
        chunk = F.pmod(F.xxhash64("vec_id"), F.col("chunks"))
        base = indexed.join(cuts, "list").select("list", chunk.cast("int").alias("chunk"), F.explode(
            F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "vec_id", "vector")
        group = F.pmod(F.xxhash64("query_id"), F.col("groups"))
        asking = asked.join(cuts, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                                                 group.cast("int").alias("group"), "query_id", "query", "max_distance")
        keys = ["list", "chunk", "group"]
        return asking.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(search, schema)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    # Unit vectors with cosine c are the square root of 2 - 2 c apart.
    farthest = F.lit(4.0)
    queries = indexed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), farthest.alias("max_distance"), F.col("list").alias("list"))
    nearby = cut_lineage(searched(queries).withColumn("rank", rank).where(F.col("rank") <= k).drop("rank"))
    limits = nearby.groupBy("query_id").agg(F.when(F.count("*") == k, 2 - 2 * F.min("score")).otherwise(farthest).alias("max_distance"))
    limited = queries.drop("max_distance").join(limits, "query_id", "left").select(
        "query_id", "query", F.greatest(F.coalesce("max_distance", farthest), F.lit(0.0)).alias("max_distance"), "list")
    # Only list numbers are kept; the vectors are copied when they are dealt out.
    further = cut_lineage(limited.mapInArrow(probe, f"query_id long, query {kind}, max_distance double, lists array<int>"))
    found = nearby.unionByName(searched(further.select("query_id", "query", "max_distance", F.explode("lists").alias("list"))))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
