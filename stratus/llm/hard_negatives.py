"""Hard negatives for contrastive training.

For an anchor and each of its positives, the nearest rows of the same label, these are the
rows of other labels that score highest inside a window below the positive's score. All
rows stand in the leaves of a :class:`SplitTree`; a search looks only into leaves whose
stored distances allow scores in its window, and compares every row there exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.split_tree import SplitTree
from stratus.sources.storage import saved

#: Rows that split points are picked from and that give searches their first bounds.
SAMPLE = 4096
#: Rows of a leaf aimed at, and of the blocks that rows and queries are compared in.
LEAF, QUERIES = 2048, 1024
#: Hits that a task holds before it passes them on.
HELD = 1_000_000
#: Rows are compared in so many parts at least, and in more once a part has so many numbers.
PARTS, PART = 32, 1 << 24

_BLOCK = ("ids", "labels", "vectors")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.int64).reshape(len(vectors), -1 if len(vectors) else 0)


def best(query: np.ndarray, score: np.ndarray, id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort([id, -score, query])
    query, score, id = query[order], score[order], id[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], score[kept], id[kept]


@dataclass(frozen=True)
class Guide:
    """What a search knows before it looks into a leaf: the tree, and the ids and labels of
    the sample that its points come from. ``number`` is the type that holds all scores."""

    tree: SplitTree
    ids: np.ndarray
    labels: np.ndarray
    number: type

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products, exact."""
        return (queries.astype(self.number) @ rows.astype(self.number).T).astype(np.int64)

    def fitting(self, scores: np.ndarray, block: dict, ids: np.ndarray, labels: np.ndarray, same: bool) -> np.ndarray:
        """Whether a row answers a query: another id, the same or another label, a score in
        the query's window."""
        alike = block["labels"][:, None] == labels
        inside = (scores >= block["low"][:, None]) & (scores <= block["high"][:, None])
        return (alike if same else ~alike) & inside & (block["ids"][:, None] != ids)


@dataclass(frozen=True)
class LabelledIndex:
    """``rows`` holds ``(id, label, vector, leaf)``, ``blocks`` the same rows packed by leaf and
    dealt to ``parts`` parts."""

    guide: Guide
    rows: DataFrame
    blocks: DataFrame
    parts: int


def build_index(rows: DataFrame) -> LabelledIndex:
    """Indexes all of ``rows`` (``id``, ``label``, ``vector``: longs).

    Rows with a null take no part. Of rows with one id the least takes part, by label, then
    vector. Shorter vectors count as ending in zeros. Split points come from at most
    ``SAMPLE`` rows, picked by a hash of the id; the ranges between them cover every row.
    """
    usable = rows.where("id is not null and label is not null and vector is not null and size(vector) > 0")
    single = saved(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x)
    count, size, longest = single.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size or 0) - F.size("vector")))
    single = single.withColumn("vector", padded)
    sample = single.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().to_pandas()
    tree = SplitTree(_matrix(sample["vector"]), longest or 0.0, min(1, LEAF / max(count, 1)))

    @F.pandas_udf("int")
    def leaf(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaves(_matrix(vectors)), dtype="int32")

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tree.measure(_matrix(batch["vector"]))
        place = np.flatnonzero(np.isfinite(tree.nearest))
        yield pd.DataFrame({"place": place, "nearest": tree.nearest.flat[place], "farthest": tree.farthest.flat[place]})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for leaf, own in batch.groupby("leaf"):
                for start in range(0, len(own), LEAF):
                    part = own.iloc[start : start + LEAF]
                    arrays = part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"])
                    yield pd.DataFrame([(leaf, *(a.tobytes() for a in arrays))], columns=["leaf", *_BLOCK])

    placed = saved(single.withColumn("leaf", leaf("vector")), "vector-leaves")
    measured = placed.select("vector").mapInPandas(ranges, "place long, nearest double, farthest double")
    found = measured.groupBy("place").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")).toArrow().to_pandas()
    for name in ("nearest", "farthest"):
        getattr(tree, name).flat[found["place"].to_numpy()] = found[name].to_numpy()
    by_leaf = placed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf")
    blocks = by_leaf.mapInPandas(packed, "leaf int, ids binary, labels binary, vectors binary")
    parts = max(PARTS, -(-(count * (size or 0)) // PART))
    blocks = saved(blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts))), "leaf-blocks")
    # Floats hold whole numbers exactly below 2**53 and multiply faster.
    number = np.float64 if (longest or 0) < 1 << 53 else np.int64
    guide = Guide(tree, sample["id"].to_numpy(np.int64), sample["label"].to_numpy(np.int64), number)
    return LabelledIndex(guide, placed, blocks, parts)


def search(index: LabelledIndex, queries: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` highest scores with rows of the same label (or of another) inside the window
    of each query, ties to the smaller id: ``(query_id, tag, id, score, rank)``.

    ``queries`` are rows of the index with ``low`` and ``high``, both included, and a ``tag``
    that tells queries of one row apart.
    """
    guide, ends = index.guide, ("low", "high", "tag")
    names = [*_BLOCK, *ends]

    def aimed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries in blocks, each with the leaves it has to look into."""
        for batch in batches:
            for start in range(0, len(batch), QUERIES):
                part = batch.iloc[start : start + QUERIES]
                block = dict(zip(names, (part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"]),
                                         *(part[end].to_numpy() for end in ends))))
                # The k-th best row of the sample bounds what can still be among the k best.
                scores = guide.scores(block["vectors"], guide.tree.points)
                scores = np.where(guide.fitting(scores, block, guide.ids, guide.labels, same), scores, block["low"][:, None])
                if scores.shape[1] >= k:
                    block["low"] = np.partition(scores, -k, axis=1)[:, -k]
                leaves = guide.tree.reached(block["vectors"], block["low"], block["high"]).any(axis=0)
                row = (np.flatnonzero(leaves).tolist(), *(block[name].tobytes() for name in names))
                yield pd.DataFrame([row], columns=["leaves", *(f"query_{name}" for name in names)])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best hits of each query among the blocks that this task sees."""
        held: dict[bytes, tuple] = {}
        for batch in batches:
            for pair in batch.to_dict("records"):
                block = {name: np.frombuffer(pair[f"query_{name}"], np.int64) for name in names}
                ids, labels, rows = (np.frombuffer(pair[name], np.int64) for name in _BLOCK)
                queries = block["vectors"].reshape(len(block["ids"]), -1)
                scores = guide.scores(queries, rows.reshape(len(ids), -1))
                query, row = np.nonzero(guide.fitting(scores, block, ids, labels, same))
                key = pair["query_ids"] + pair["query_tag"]
                hits = block, (query, scores[query, row], ids[row])
                if key in held:
                    hits = block, tuple(map(np.concatenate, zip(held[key][1], hits[1])))
                held[key] = block, best(*hits[1], k)
            if sum(len(hits[0]) for _, hits in held.values()) > HELD:
                yield from _listed(held)
                held = {}
        yield from _listed(held)

    near = queries.repartitionByRange("leaf", "id").select("id", "label", "vector", *ends)
    blocks = near.mapInPandas(aimed, "leaves array<int>, " + ", ".join(f"query_{name} binary" for name in names))
    # A block of queries goes once to each part, not once to each leaf. Spark doesn't see how these
    # copies grow and would send them all to every task.
    dealt = blocks.withColumn("part", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, index.parts - 1)))))
    pairs = dealt.hint("merge").join(index.blocks, "part").where("array_contains(leaves, leaf)").drop("part", "leaf", "leaves")
    hits = pairs.mapInPandas(compared, "query_id long, tag long, id long, score long")
    order = Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _listed(held: dict) -> Iterator[pd.DataFrame]:
    for block, (query, score, id) in held.values():
        yield pd.DataFrame({"query_id": block["ids"][query], "tag": block["tag"][query], "id": id, "score": score})


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each row of ``rows`` (``id``, ``label``, ``vector``: longs) that the condition
    ``anchors`` picks, and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels whose score lies in the ``window``, in per cent of
    the positive's: ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``. Ties go to the smaller id; there are fewer rows where fewer fit.

    For odd rows see :func:`build_index`. An anchor that is alone with its label has no rows.
    """
    index = build_index(rows)
    chosen = index.rows.where(anchors)
    least = F.lit(-(2**62)).cast("long")
    open_ = chosen.withColumns({"low": least, "high": -least, "tag": F.lit(0).cast("long")})
    found = saved(search(index, open_, positives, same=True), "positives")
    near = found.selectExpr("query_id as id", "id as tag", "score as positive_score")
    low, high = (f"(positive_score * {share} + {up}) div 100" for share, up in zip(window, (99, 0)))
    windows = near.where("positive_score >= 0").selectExpr("id", "tag", f"{low} as low", f"{high} as high")
    hits = search(index, chosen.join(windows, "id"), negatives, same=False)
    return hits.withColumnsRenamed({"id": "negative_id", "query_id": "id"}).join(near, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", "negative_id",
        "positive_score", F.col("score").alias("negative_score"),
    )
