"""Exact top-k search by inner product, with distributed histogram selection.

Every query is scored against every row, block by block. Instead of moving
scores, each block counts them in the bins of its queries' current ranges; the
summed counts tell in which bin a query's k-th best score lies, and the next
round looks into that bin only, until the k-th best score is known exactly. A last
pass returns the scores that reach it, ties going to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.sources.storage import saved

BINS = 4096
#: Rows of a block of queries and of a block of candidates.
QUERY_ROWS, ROWS = 512, 2048


def scaled(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a null or empty vector
    and for one with a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(
        usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def _blocks(rows: DataFrame, count: int, name: str, *columns: str) -> DataFrame:
    """Rows gathered into ``count`` blocks of about equal size: one array of each
    column, vectors laid end to end. Repeated rows count once."""
    block = F.sort_array(F.collect_set(F.struct("id", "vector", *columns)))
    return (
        rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(f"{name}_block"))
        .agg(block.alias("rows"))
        .select(
            f"{name}_block",
            F.col("rows.id").alias(f"{name}_ids"),
            F.flatten("rows.vector").alias(f"{name}_vectors"),
            *(F.col(f"rows.{c}").alias(c) for c in columns),
        )
    )


def _scores(pair: dict, exact_floats: bool) -> np.ndarray:
    """Inner products of a block of queries (rows) and of candidates (columns). BLAS
    works on floats, which hold every sum exactly below 2**53."""
    kind = np.float64 if exact_floats else np.int64
    queries, rows = (
        np.asarray(pair[f"{side}_vectors"], kind).reshape(len(pair[f"{side}_ids"]), -1) for side in ("query", "row")
    )
    return (queries @ rows.T).astype(np.int64)


def _pairs(batches: Iterator[pd.DataFrame], exact_floats: bool) -> Iterator[tuple]:
    for batch in batches:
        for pair in batch.to_dict("records"):
            other = np.not_equal.outer(pair["query_ids"], pair["row_ids"])
            yield pair, _scores(pair, exact_floats), other


def _histogram(batches: Iterator[pd.DataFrame], k: int, width: int, exact_floats: bool) -> Iterator[pd.DataFrame]:
    """Counts per query and bin of the range that starts at ``low``. Bins below a
    block's own k-th best score cannot hold the overall one and are left out."""
    for pair, scores, other in _pairs(batches, exact_floats):
        bins = (scores - np.asarray(pair["low"])[:, None]) // width
        query, row = np.nonzero(other & (bins >= 0) & (bins < BINS))
        count = np.bincount(query * BINS + bins[query, row], minlength=len(scores) * BINS).reshape(-1, BINS)
        better = np.cumsum(count[:, ::-1], axis=1)[:, ::-1] - count
        query, filled = np.nonzero((count > 0) & (better < k))
        yield pd.DataFrame(
            {"id": np.asarray(pair["query_ids"])[query], "bin": filled, "n": count[query, filled]}
        )


def _best(batches: Iterator[pd.DataFrame], k: int, exact_floats: bool) -> Iterator[pd.DataFrame]:
    """Each query's scores of at least ``low``, at most k a block: the best, then the
    smallest ids."""
    for pair, scores, other in _pairs(batches, exact_floats):
        query, row = np.nonzero(other & (scores >= np.asarray(pair["low"])[:, None]))
        score, id = scores[query, row], np.asarray(pair["row_ids"])[row]
        order = np.lexsort([id, -score, query])
        query, score, id = query[order], score[order], id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < k
        yield pd.DataFrame(
            {"query_id": np.asarray(pair["query_ids"])[query[kept]], "vec_id": id[kept], "score": score[kept]}
        )


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner
    product with each query, all if there are fewer; ties go to the smaller id and a
    row never answers a query of the same id.

    Both tables hold ``id`` (long) and ``vector`` (array of long); rows with a null in
    either take no part. Repeated rows count once, so an id must not stand for two
    vectors. Shorter vectors count as filled up with zeros. Scores must fit a long.
    """
    rows, queries = (t.select("id", "vector").where("id is not null and vector is not null") for t in (rows, queries))
    size = F.max(F.array_max(F.transform("vector", F.abs)))
    n_rows, largest, length = rows.agg(F.count("*"), size, F.max(F.size("vector"))).first()
    n_queries, largest_query, query_length = queries.agg(F.count("*"), size, F.max(F.size("vector"))).first()
    length = max(length or 0, query_length or 0)
    bound = length * (largest or 0) * (largest_query or 0)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))
    filled = F.when(F.size("vector") == length, F.col("vector")).otherwise(F.concat("vector", zeros))
    rows, queries = (t.withColumn("vector", filled) for t in (rows, queries))
    exact_floats = bound < 1 << 53
    row_blocks, query_blocks = -(-n_rows // ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    candidates = saved(_blocks(rows, row_blocks, "row"), "vector-blocks")

    def paired(low: DataFrame) -> DataFrame:
        blocks = _blocks(queries.join(low, "id"), query_blocks, "query", "low")
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
        return blocks.withColumn("row_block", everywhere).join(candidates, "row_block")

    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    start = F.lit(-bound).cast("long").alias("low"), F.lit(0).cast("long").alias("better")
    found = queries.select("id").distinct().select("id", *start)
    while width:
        counts = paired(found.select("id", "low")).mapInPandas(
            lambda batches, width=width: _histogram(batches, k, width, exact_floats), "id long, bin long, n long"
        )
        higher = Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
        at = F.struct(
            (F.col("low") + F.col("bin") * width).alias("low"), (F.col("better") + F.col("higher")).alias("better")
        )
        found = saved(
            counts.groupBy("id", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("higher", F.coalesce(F.sum("n").over(higher), F.lit(0)))
            .join(found, "id")
            .where(F.col("better") + F.col("higher") < k)
            .groupBy("id")
            .agg(F.min_by(at, "bin").alias("at"))
            .select("id", "at.*"),
            "kth-scores",
        )
        width //= BINS
    best = paired(found.select("id", "low")).mapInPandas(
        lambda batches: _best(batches, k, exact_floats), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
