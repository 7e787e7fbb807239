"""Hard negatives for contrastive training: rows of another label that are nearly as close to an
anchor as its own positives.

Anchors with similar directions form clusters. For each cluster the candidates are sorted once by
the highest score that any member could give them: the angle between candidate and cluster centre,
less the widest angle of a member, bounds the angle to every member. Each member walks down this
shared list and stops as soon as the bound proves that nothing further down can enter its result,
so results are exact whatever the clusters look like.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrilake.llm.lineage import saved

CLUSTERS = 32
FITTED_ANCHORS = 4096              # anchors that the cluster centres are fitted on
BLOCK_ROWS = 32_768
BLOCK_ANCHORS = 4096
FIRST_STEP = 256                   # candidates compared before the first look at the bound; doubles
EXACT = 2.0 ** 53
ROUNDING = 1e-7                    # more than angles lose by floating point


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(lengths(vectors), 1e-300)[:, None]


def fit_centres(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 10) -> np.ndarray:
    """Unit vectors in the middle of groups with similar directions (spherical k-means)."""
    units = directions(vectors)
    centres = np.unique(units, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(clusters, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(lengths(sums)[:, None] > 0, directions(sums), centres)
    return centres


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact up to 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def walk(asked: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """The best ``k`` rows for each request of one cluster with scores from ``low`` to ``high``, of the
    request's own label or of any other; columns ``request`` (the place in ``asked``), ``id`` and ``score``."""
    vectors, candidates = np.stack(asked["vector"]), np.stack(rows["vector"])
    low, high = asked["low"].to_numpy(np.float64), asked["high"].to_numpy(np.float64)
    centre = directions(directions(vectors).mean(0, keepdims=True))[0]
    size = lengths(candidates)
    widest = np.arccos(np.clip(directions(vectors) @ centre, -1, 1).min())
    angle = np.arccos(np.clip(directions(candidates) @ centre, -1, 1))
    bound = size * (np.cos(np.clip(angle - widest, 0, np.pi)) + ROUNDING)
    order = np.argsort(-bound, kind="stable")
    candidates, bound = candidates[order], bound[order]
    ids, labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]

    best = pd.DataFrame({"request": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
    walking, need, reach = np.arange(len(asked)), low.copy(), lengths(vectors)
    start, step = 0, FIRST_STEP
    while start < len(order) and len(walking):
        part = slice(start, start + step)
        score = scores(vectors[walking], candidates[part])
        fits = (labels[part] == asked["label"].to_numpy()[walking][:, None]) == same_label
        fits &= (score >= need[walking][:, None]) & (score <= high[walking][:, None])
        fits &= ids[part] != asked["id"].to_numpy()[walking][:, None]
        member, candidate = np.nonzero(fits)
        new = pd.DataFrame({"request": walking[member], "id": ids[part][candidate], "score": score[member, candidate]})
        best = (pd.concat([best, new]).sort_values(["request", "score", "id"], ascending=[True, False, True])
                .drop_duplicates(["request", "id"]).groupby("request").head(k))
        last = best.groupby("request")["score"].agg(["size", "last"])
        full = last[last["size"] == k]
        need[full.index] = np.maximum(low[full.index], full["last"])
        start, step = start + step, 2 * step
        if start < len(order):
            walking = walking[bound[start] * reach[walking] >= need[walking]]
    return best


def search(asked: DataFrame, rows: DataFrame, centres: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``positive_score``, ``id``, ``score`` and ``rank`` of the best ``k``
    rows for each request. Requests and rows meet in blocks of bounded size, dealt by hash, so neither a
    common label nor a crowded direction makes a block larger."""
    blocks, chunks = rows.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_ANCHORS + 1

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def find(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        if asked.empty or rows.empty:
            return pd.DataFrame(columns=columns)
        asked = asked.drop_duplicates(["id", "positive_id"]).reset_index(drop=True)
        cluster = (directions(np.stack(asked["vector"])) @ centres.T).argmax(1)
        found = []
        for _, members in asked.groupby(cluster):
            members = members.reset_index(drop=True)
            best = walk(members, rows, same_label, k)
            found.append(best.assign(**{name: members[of].to_numpy()[best["request"]] for name, of in
                                        zip(columns, ("id", "positive_id", "positive_score"))}))
        return pd.concat(found)[columns]

    rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])       # a cogroup needs columns of its own on each side
    found = (asked.withColumn("chunk", own(chunks)).withColumn("block", every(blocks)).groupBy("block", "chunk")
             .cogroup(rows.withColumn("block", own(blocks)).withColumn("chunk", every(chunks)).groupBy("block", "chunk"))
             .applyInPandas(find, "anchor_id long, positive_id long, positive_score long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        least_pct: int = 30, most_pct: int = 90, *, steps: int = 256, id_column: str = "vec_id",
                        label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """Hard negatives for the rows of ``rows`` where the condition ``anchors`` holds.

    Components count in whole ``1 / steps``, rounded down, so scores are inner products of whole numbers and
    never depend on the order of adding. An anchor's positives are the ``positives`` other rows of
    its label with the highest scores. For each of them the negatives are the ``negatives`` best rows of
    other labels whose score is at least ``least_pct`` and at most ``most_pct`` percent of the positive's;
    equal scores go by id. One row per negative: ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``.

    All vectors have the same length. Rows with a null id or label, or a vector that is null or holds a null
    or non-finite component, take no part; of rows that repeat an id one counts. Where fewer rows
    qualify, fewer are returned, none for an empty table.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = saved(rows.where(finite & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
                   .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                           F.transform(vector, lambda x: F.floor(x * steps).cast("double")).alias("vector"),
                           anchors.alias("is_anchor")))
    own = chosen.where("is_anchor").drop("is_anchor")
    rest = chosen.drop("is_anchor")
    drawn = own.orderBy(F.xxhash64("id"), "id").limit(FITTED_ANCHORS).toPandas()
    if drawn.empty:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    centres = fit_centres(np.stack(drawn["vector"]))

    asked = own.selectExpr("*", "0L AS positive_id", "0L AS positive_score",
                           "double('-infinity') AS low", "double('infinity') AS high")
    near = search(asked, rest, centres, True, positives).select(
        F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    bounds = near.where("positive_score >= 0").selectExpr(
        "*", f"double((positive_score * {least_pct} + 99) div 100) AS low",
        f"double(positive_score * {most_pct} div 100) AS high")
    found = search(saved(own.join(bounds, "id")), rest, centres, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
