"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, each learned on one half of the vectors, span a grid of
cells. Every vector lies in the cell of its nearest two codewords. A search
visits cells in order of distance, combining the two sorted codeword lists,
until enough cells are seen to reach the target recall, and checks the
vectors there exactly. Of equal vectors only one is indexed, with their number.
The codebooks grow with the number of vectors, so that a cell keeps its size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stage
from segmint.llm.components import connected_components

#: Vectors compared at a time, and the most of one cell that a task holds.
BLOCK = 2048

#: Vectors of one label that a cell should hold on average, and the fewest and most words of a codebook.
PER_CELL, FEWEST_WORDS, MOST_WORDS = 32, 16, 1024


def codewords_for(count: int) -> int:
    """Words of each codebook for a largest label of ``count`` vectors: the grid has a cell for every ``PER_CELL``."""
    return min(max(math.ceil(math.sqrt(count / PER_CELL)), FEWEST_WORDS), MOST_WORDS)


def codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centres of ``points`` by k-means; fewer if there are fewer different points."""
    rng = np.random.default_rng(seed)
    different = np.unique(points, axis=0)
    centres = different[rng.permutation(len(different))[:size]].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)[None]


def nearest_cells(left: np.ndarray, right: np.ndarray, visits: int) -> list[int]:
    """The ``visits`` cells with the smallest summed distance, nearest first, by multi-sequence traversal."""
    i_order, j_order = left.argsort(kind="stable"), right.argsort(kind="stable")
    queue, queued, found = [(left[i_order[0]] + right[j_order[0]], 0, 0)], {(0, 0)}, []
    while queue and len(found) < visits:
        _, i, j = heapq.heappop(queue)
        found.append(int(i_order[i]) * len(right) + int(j_order[j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in queued:
                queued.add((a, b))
                heapq.heappush(queue, (left[i_order[a]] + right[j_order[b]], a, b))
    return found


def visits_for(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], min_cosine: float, recall: float, most: int = 1024, seed: int = 6) -> int:
    """Cells to visit so that the given share of vectors at the smallest accepted cosine is found.

    Measured on partners made by turning each sample vector by exactly that angle in a random direction.
    """
    if not len(sample):
        return 1
    rng = np.random.default_rng(seed)
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1)[:, None] * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    partners = min_cosine * sample + np.sqrt(1 - min_cosine ** 2) * aside
    half = sample.shape[1] // 2
    (la, ra), (lb, rb) = [(distances(x[:, :half], books[0]), distances(x[:, half:], books[1])) for x in (sample, partners)]
    home = lb.argmin(axis=1) * len(books[1]) + rb.argmin(axis=1)
    ranks = []
    for a, b, cell in zip(la, ra, home, strict=True):
        cells = nearest_cells(a, b, most)
        ranks.append(cells.index(cell) + 1 if cell in cells else most)
    return int(np.quantile(ranks, recall, method="higher"))


def _unit(batch: pd.Series) -> np.ndarray:
    points = np.array(batch.tolist(), dtype=np.float64)
    return points / np.linalg.norm(points, axis=1)[:, None]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, recall: float = 0.99, codewords: int | None = None, sample_size: int = 2000) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``min_cosine``.

    ``vectors`` has ``vec_id, embedding, label``. Returns one row per row:
    ``vec_id, n_links`` (other rows linked directly) and ``component_id`` (the
    smallest id reachable, itself included). Vectors that are null, zero,
    or hold a null or non-finite component link with nothing, nor do rows
    without a label or id; vectors of different lengths don't link. Without
    ``codewords`` their number follows the size of the largest label. The codebooks and the
    number of cells to visit come from at most ``sample_size`` vectors, or 20 for
    each codeword if that is more; all are indexed and searched.
    """
    spark = vectors.sparkSession
    size = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (size > 0) & (size < float("inf")) & ~F.isnan(size)
    content = F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "label", "embedding"))
    rows = stage(vectors.select("vec_id", "embedding", "label", F.monotonically_increasing_id().alias("row"), F.when(fit, content).alias("content")), "vectors")
    firsts = stage(rows.where("content is not null").groupBy("content")
                   .agg(F.min("row").alias("row"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "different-vectors")
    usable = stage(rows.select("row", "label", "embedding", F.size("embedding").alias("dim"))
                   .join(firsts.select("row", F.col("first_id").alias("vec_id"), "copies"), "row"), "usable")
    links = spark.createDataFrame([], "row long, vec_id long, other long, n_links long")
    for dim in [r.dim for r in usable.select("dim").distinct().collect()]:
        links = links.unionByName(stage(_links(usable.where(F.col("dim") == dim), dim, min_cosine, recall, codewords, sample_size), "vector-links"))
    counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "other")).withColumnRenamed("node", "first_id")
    found = (firsts.join(counts, "row", "left").join(groups, "first_id", "left")
             .select("content", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")))
    linked = rows.select("vec_id", "content").join(found, "content").select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.where("content is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def _links(usable: DataFrame, dim: int, min_cosine: float, recall: float, codewords: int | None, sample_size: int) -> DataFrame:
    """For each vector and compared block: ``row, vec_id``, its ``n_links`` there and ``other``, the smallest id reached in the block.

    A vector with ``copies`` counts as that many links. So a group of n alike costs n rows for each block, not n squared.
    A pair met from one end only counts at both; one met from either end counts once at each.
    """
    codewords = codewords or codewords_for(usable.groupBy("label").count().agg(F.max("count")).first()[0])
    sample = _unit(usable.orderBy(F.xxhash64("vec_id"), "row").limit(max(sample_size, 20 * codewords)).select("embedding").toPandas()["embedding"])
    half = max(dim // 2, 1)
    books = codebook(sample[:, :half], codewords), codebook(sample[:, half:], codewords)
    visits = visits_for(sample[:500], books, min_cosine, recall)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Home cell (``seeks`` false) and visited cells of each vector."""
        for batch in batches:
            points = _unit(batch["embedding"])
            left, right = distances(points[:, :half], books[0]), distances(points[:, half:], books[1])
            cells = [nearest_cells(a, b, visits) for a, b in zip(left, right, strict=True)]
            home = left.argmin(axis=1) * len(books[1]) + right.argmin(axis=1)
            yield batch.assign(cells=cells, home=home)

    placed = stage(usable.drop("dim").mapInPandas(indexed, "row long, vec_id long, copies long, label int, embedding array<float>, cells array<long>, home long"), "cells")
    cells = placed.select("label", "row", "vec_id", "copies", "embedding", "cells", "home", F.explode("cells").alias("cell"))
    # Both sides of a full cell are cut into parts of bounded size, and every part of one meets every part of the other.
    parts = lambda rows, name: rows.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    homes = placed.select("label", F.col("home").alias("cell"), "row", "vec_id", "copies", "embedding", "cells", "home")
    load = stage(parts(homes, "blocks").join(parts(cells, "searches"), ["label", "cell"]), "cell-sizes")

    def dealt(rows: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        return rows.join(load, ["label", "cell"]).select(
            "label", "cell", "row", "vec_id", "copies", "embedding", "cells", "home", F.pmod(F.xxhash64("row"), F.col(own_parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1)).alias(other))

    stored, seeking = dealt(homes, "block", "blocks", "search", "searches"), dealt(cells, "search", "searches", "block", "blocks")
    stored = stored.toDF(*stored.columns)  # columns of its own, as both sides come from one table

    def compared(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"row": [], "vec_id": [], "other": [], "n_links": []}, dtype="int64")
        if own.empty or other.empty:
            return none
        close = _unit(own["embedding"]) @ _unit(other["embedding"]).T >= min_cosine
        close &= own["row"].to_numpy()[:, None] != other["row"].to_numpy()[None]
        if not close.any():
            return none
        own, other = own[close.any(axis=1)], other[close.any(axis=0)]
        close = close[close.any(axis=1)][:, close.any(axis=0)]
        # The other end counts the pair here only if its own search doesn't come to this end's home.
        unseen, homes, visited = close.copy(), own["home"].to_numpy()[:, None], np.array(other["cells"].tolist())
        for cell in visited.T:
            unseen &= homes != cell[None]
        counts, back = close @ other["copies"].to_numpy(), own["copies"].to_numpy() @ unseen
        mine, theirs, before = own["vec_id"].to_numpy(), other["vec_id"].to_numpy(), None
        label, far = mine, np.iinfo(np.int64).max
        while before is None or (label != before).any():
            before = label
            theirs = np.minimum(theirs, np.where(close, label[:, None], far).min(axis=0))
            label = np.minimum(label, np.where(close, theirs[None], far).min(axis=1))
        return pd.concat([pd.DataFrame({"row": own["row"], "vec_id": mine, "other": label, "n_links": counts}),
                          pd.DataFrame({"row": other["row"], "vec_id": other["vec_id"], "other": theirs, "n_links": back})])

    keys = ("label", "cell", "block", "search")
    return seeking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compared, "row long, vec_id long, other long, n_links long")
