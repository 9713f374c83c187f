"""Exact search for the highest inner products with the threshold algorithm.

Candidates are dealt into blocks of bounded size.  A block keeps one list of its
vectors for each dimension, sorted by that dimension.  For a query, all lists are
read from the end where they add most to the score; each vector met is scored in full.
No vector still unseen can score more than the sum of what the lists show at the
current depth, so reading stops once the k-th best score is above that sum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.text import read_table

#: Vectors in a block of candidates, and queries that one task answers over it.  Each block is copied and
#: sorted anew for every group of queries, so groups are as large as memory easily allows.
CANDIDATES = 16_384
QUERIES = 8_192
#: Depth of the first step into the lists; each step doubles it.
FIRST_DEPTH = 16


class SortedLists:
    """One block of vectors with its per-dimension lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but those with the id ``own``, ties to the smaller id."""
        dims = np.flatnonzero(query)
        factors, seen, n, depth = query[dims], self.ids == own, len(self.ids), 0

        def entries(start: int, end: int) -> np.ndarray:
            """Rows of the lists in reading order: from the top where the factor is positive."""
            at = np.arange(start, min(end, n))[:, None]
            return self.order[np.where(factors > 0, n - 1 - at, at), dims]

        ids, scores = np.empty(0, self.ids.dtype), np.empty(0, self.vectors.dtype)
        step = FIRST_DEPTH
        while depth < n:
            new = np.zeros(n, bool)
            new[entries(depth, depth + step).ravel() if len(dims) else slice(None)] = True
            new &= ~seen
            seen |= new
            ids, scores = np.concatenate((ids, self.ids[new])), np.concatenate((scores, self.vectors[new] @ query))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            depth, step = depth + step, step * 2
            if depth >= n or seen.all() or len(ids) == k and scores[-1] > self.vectors[entries(depth, depth + 1)[0], dims] @ factors:
                break
        return ids, scores


def integer_vector(column: str) -> Column:
    """floor(256 x) of each component; null if the vector is null or holds a null or non-finite one."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * 256)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all vectors with another id.

    Both tables have ``vec_id`` and ``vector`` (integers; null vectors take no part;
    shorter ones count as padded with zeros).  Ties go to the smaller id.  Every row is
    a candidate, so a repeated vector can appear twice; repeated query rows count once.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    n_blocks = max(1, -(-vectors.count() // CANDIDATES))
    n_groups = max(1, -(-queries.count() // QUERIES))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return rows.select("*", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int").alias(own), copies.alias(other))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if candidates.num_rows and asked.num_rows:
            width = max(len(x) for t in (candidates, asked) for x in t.column("vector"))

            def matrix(table: pa.Table) -> np.ndarray:
                rows = [x.values.to_numpy() for x in table.column("vector")]
                return np.array([np.pad(x, (0, width - len(x))) for x in rows], np.int64)

            block, wanted = matrix(candidates), matrix(asked)
            if width * float(np.abs(block).max(initial=0)) * float(np.abs(wanted).max(initial=0)) < 2**53:
                block, wanted = block.astype(float), wanted.astype(float)  # exact in this range, and faster
            lists = SortedLists(candidates.column("vec_id").to_numpy(), block)
            for own, query in zip(asked.column("vec_id").to_pylist(), wanted):
                found += [(own, i, int(s)) for i, s in zip(*map(np.ndarray.tolist, lists.top(query, own, k)))]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = (
        dealt(vectors, "block", n_blocks, "part", n_groups)
        .groupBy("block", "part")
        .cogroup(dealt(queries, "part", n_groups, "block", n_blocks).groupBy("block", "part"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", integer_vector("embedding").alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
