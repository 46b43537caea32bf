"""Nearest vectors by inner product, found through randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.staging import staged

# A search task compares at most about this many vectors with this many queries; more queries mean fewer copies of
# the vectors.
VECTORS_PER_TILE = 16384
QUERIES_PER_TILE = 8192
# Width of the error bound of an estimate, in standard deviations of a random rotation.
BOUND = 3.0
# Best estimates compared first, for each vector wanted.
FIRST_COMPARED = 10


def rotation(dimension: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed + dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: DataFrame) -> DataFrame:
    """Add one-bit codes to ``vec_id, embedding``.

    Returns ``vec_id, embedding, dimension, code, norm, fit``: after the
    rotation, ``code`` has the sign of every component, and ``fit`` is the
    cosine between the vector and its code. Vectors that are null, empty or
    zero, or hold a null or a non-finite component, are left out.
    """
    usable = vectors.where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimension, part in batch.groupby(batch["embedding"].map(len)):
                values = np.stack(part["embedding"]).astype(np.float64)
                norm = np.linalg.norm(values, axis=1)
                turned = values @ rotation(dimension)
                packed = np.packbits(turned > 0, axis=1)
                yield part.assign(dimension=dimension, code=[c.tobytes() for c in packed], norm=norm,
                                  fit=np.abs(turned).sum(axis=1) / (norm * np.sqrt(dimension)))

    return usable.select("vec_id", F.col("embedding").cast("array<double>")).mapInPandas(
        run, "vec_id bigint, embedding array<double>, dimension int, code binary, norm double, fit double")


def search_tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a tile's vectors to each of its queries.

    Codes give an estimate of every inner product and a bound of its error.
    The vectors with the best estimates are compared exactly, and then all whose
    upper bound reaches the k-th best of these scores.
    """
    dimension = int(vectors["dimension"].iloc[0])
    ids = vectors["vec_id"].to_numpy()
    exact = np.stack(vectors["embedding"])
    packed = np.frombuffer(b"".join(vectors["code"]), np.uint8).reshape(len(ids), -1)
    signs = np.unpackbits(packed, axis=1, count=dimension).astype(np.float32) * 2 - 1
    norm, fit = vectors["norm"].to_numpy(), vectors["fit"].to_numpy()
    scale = (norm / (fit * np.sqrt(dimension))).astype(np.float32)
    error = (BOUND * norm * np.sqrt(np.maximum(1 - fit**2, 0)) / (fit * np.sqrt(max(dimension - 1, 1)))) \
        .astype(np.float32)
    turn = rotation(dimension)
    pool = min(len(ids), k * FIRST_COMPARED)
    found = []
    for query, vector, length in zip(queries["vec_id"], queries["embedding"], queries["norm"]):
        others = ids != query
        estimate = np.where(others, signs @ (vector @ turn).astype(np.float32) * scale, -np.inf)
        likely = np.argpartition(estimate, -pool)[-pool:]
        first = np.where(others[likely], (exact[likely] * vector).sum(axis=1), -np.inf)
        least = np.partition(first, -k)[-k] if pool > k else -np.inf
        reach = estimate + error * np.float32(length) >= least
        reach[likely] = True
        near = np.flatnonzero(reach & others)
        scores = (exact[near] * vector).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, other than itself.

    Both inputs have ``vec_id`` (a unique bigint) and ``embedding``. Returns
    ``query_id, rank, vec_id, score``, nearest first from rank 1, ties by
    vec_id. Only vectors of a query's own length are compared with it, and
    vectors that ``encode`` leaves out take no part.

    All vectors meet all queries in tiles of bounded size, one task each; each
    tile gives its ``k`` best per query.
    """
    coded, asked = staged(encode(vectors), "codes"), staged(encode(queries).drop("code", "fit"), "queries")
    columns = max(1, -(-coded.count() // VECTORS_PER_TILE))
    rows = max(1, -(-asked.count() // QUERIES_PER_TILE))
    dealt = coded.withColumn("column", F.pmod(F.xxhash64("vec_id"), F.lit(columns))) \
        .withColumn("row", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(rows - 1).cast("bigint"))))
    asking = asked.withColumn("row", F.pmod(F.xxhash64("vec_id"), F.lit(rows))) \
        .withColumn("column", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(columns - 1).cast("bigint"))))
    tile = ["dimension", "row", "column"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_tile(left, right, k)

    found = asking.groupBy(*tile).cogroup(dealt.groupBy(*tile)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
