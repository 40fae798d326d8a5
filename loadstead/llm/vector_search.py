"""Exact top-k inner product search with a vector-approximation file (VA-file).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces" (1998). Each component is quantised to a cell, and a vector's cells bound its distance from a
query, defined here as the negated inner product. Exact vectors are read in ascending order of lower bound until the
next bound exceeds the kth smallest distance found.

The index is partitioned into pages and the queries into blocks, both of bounded size, so neither has to fit on one
machine. A search has two phases. The *scan* compares every query block with the cells of every page, without reading
exact vectors. This gives an upper bound on each query's kth distance, which prunes most pages. The *refinement*
cogroups each page's exact vectors with only the queries for which that page is still a candidate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadstead.llm.frames import salted_left_join, stored, deduplicate_by_id
from loadstead.operators.frames import collect_small

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_SQUARED_LENGTH_LIMIT = 9.2e18
# Bounds are computed in floating point, so widen them by a margin well above the rounding error.
_ROUNDING_MARGIN = 1e-9
_BOUNDS_PER_BATCH = 2**20
_EXACT_READS_PER_BATCH = 16

_PAGE_BOUNDS_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("page", pa.int32()),
        ("lower", pa.float64()),
        ("uppers", pa.list_(pa.float64())),
    ]
)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Convert each component to `floor(scale * x)`. Values that are non-finite or too large for 64 bits become null."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**62, F.floor(component))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "vector"), "vec_id", ["vector"]
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicated.where(squared_norm < _SQUARED_LENGTH_LIMIT).selectExpr(
        "cast(vec_id as bigint) as vec_id", "cast(vector as array<bigint>) as vector"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to `width`.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


@dataclass(frozen=True)
class QuantizationGrid:
    """A uniform grid: cell `c` of dimension `d` covers `widths[d]` integers starting at `lows[d] + c * widths[d]`."""

    lows: np.ndarray
    widths: np.ndarray

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Quantise each vector to its cell ids, one byte per dimension."""
        cell_ids = (
            (_to_matrix(vectors, len(self.lows)) - self.lows) // self.widths
        ).astype(np.uint8)
        return pa.array([row.tobytes() for row in cell_ids], pa.binary())

    def centres(self, cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the centre of each vector's cell."""
        cell_ids = np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(
            len(cells), len(self.lows)
        )
        return self.lows + cell_ids * self.widths + (self.widths - 1) / 2

    def distance_bounds(
        self, queries: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to any point in each cell."""
        half_widths = (self.widths - 1) / 2 + _ROUNDING_MARGIN * (
            np.abs(self.lows) + 256 * self.widths
        )
        centre_distances = -queries.astype(float) @ centres.T
        max_error = (np.abs(queries) @ half_widths)[:, None]
        return centre_distances - max_error, centre_distances + max_error


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index for k up to `max_k`, with materialised `rows` of `page`, `vec_id`, `cells` and `vector`."""

    rows: DataFrame
    grid: QuantizationGrid
    pages: int
    max_k: int


def build_approximations(
    vectors: DataFrame, max_k: int, cell_bits: int = 6, page_components: int = 2**20
) -> ApproximationFile:
    """Index `vec_id` and `vector` (an integer array) in pages of about `page_components` components.

    Vectors that are null, contain a null, or have a norm large enough to overflow a score are dropped. Missing
    components count as zero. Ties go to the smaller id, so only the first `max_k + 1` of any identical vectors can
    appear in a result; the rest are not indexed. Ids are deduplicated with `deduplicate_by_id`, and other columns are
    ignored.
    """
    if max_k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("max_k must be positive, and a cell number has 1 to 8 bits")
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        _filter_valid_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= max_k + 1)
    )
    rows = stored(eligible.drop("copy"), "vectors")

    components = rows.select(F.posexplode("vector").alias("dimension", "x"))
    ranges = sorted(
        collect_small(
            components.groupBy("dimension").agg(F.min("x"), F.max("x")), "dimensions"
        )
    )
    lows = np.array([min(low, 0) for _, low, _ in ranges], np.int64)
    highs = np.array([max(high, 0) for _, _, high in ranges], np.int64)
    grid = QuantizationGrid(lows, (highs - lows) // 2**cell_bits + 1)

    num_pages = rows.count() * len(ranges) // page_components + 1
    page = F.pmod(F.xxhash64("vec_id"), F.lit(num_pages)).cast("int").alias("page")
    cells = F.arrow_udf(lambda column: grid.cells(column), "binary")("vector").alias(
        "cells"
    )
    return ApproximationFile(
        stored(rows.select(page, "vec_id", cells, "vector"), "cells"),
        grid,
        num_pages,
        max_k,
    )


def nearest_in_bound_order(
    query: np.ndarray,
    lower_bounds: np.ndarray,
    max_distance: float,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[tuple[int, int]]:
    """Return a page's `k` smallest (distance, id) pairs, given that `max_distance` bounds the global kth distance.

    Rows of `vectors` are read in lower-bound order, stopping once no remaining row can enter the top k.
    """
    candidates = np.flatnonzero(
        (lower_bounds <= max_distance) & (lower_bounds < np.inf)
    )
    candidates = candidates[np.argsort(lower_bounds[candidates])]
    top_k, num_read = [], 0
    while num_read < len(candidates) and (
        len(top_k) < k or lower_bounds[candidates[num_read]] <= top_k[-1][0]
    ):
        batch_indices = candidates[num_read : 2 * num_read + _EXACT_READS_PER_BATCH]
        distances = -(vectors[batch_indices] @ query)
        batch_top_k = np.lexsort((ids[batch_indices], distances))[:k]
        top_k = sorted(
            [
                *top_k,
                *zip(
                    distances[batch_top_k].tolist(),
                    ids[batch_indices[batch_top_k]].tolist(),
                ),
            ]
        )[:k]
        num_read += len(batch_indices)
    return top_k


def _tile_bounds(
    grid: QuantizationGrid, page: pa.Table, block: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield query batches with their lower and upper distance bounds for the page. Self-matches get infinite bounds."""
    ids = page["vec_id"].to_numpy()
    centres = grid.centres(page["cells"])
    batch_size = max(_BOUNDS_PER_BATCH // len(ids), 1)
    for start in range(0, block.num_rows, batch_size):
        batch = block.slice(start, batch_size)
        lower_bounds, upper_bounds = grid.distance_bounds(
            _to_matrix(batch["query"], len(grid.lows)), centres
        )
        is_self_match = batch["query_id"].to_numpy()[:, None] == ids
        lower_bounds[is_self_match] = upper_bounds[is_self_match] = np.inf
        yield batch, lower_bounds, upper_bounds


def _scan_cells(
    grid: QuantizationGrid, k: int, page: pa.Table, block: pa.Table
) -> pa.Table:
    """Return the page's minimum lower bound and `k` smallest upper bounds for each query."""
    num_bounds, tables = min(k, page.num_rows), []
    for batch, lower_bounds, upper_bounds in _tile_bounds(grid, page, block):
        top_upper_bounds = np.partition(upper_bounds, num_bounds - 1)[
            :, :num_bounds
        ].tolist()
        page_ids = pa.repeat(page["page"][0], batch.num_rows)
        tables.append(
            pa.table(
                [
                    batch["query_id"],
                    page_ids,
                    lower_bounds.min(axis=1),
                    top_upper_bounds,
                ],
                _PAGE_BOUNDS_SCHEMA,
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def _read_exact(
    grid: QuantizationGrid, k: int, page: pa.Table, block: pa.Table
) -> pa.Table:
    ids = page["vec_id"].to_numpy()
    vectors = _to_matrix(page["vector"], len(grid.lows))
    hits = []
    for batch, batch_lower_bounds, _ in _tile_bounds(grid, page, block):
        queries = _to_matrix(batch["query"], len(grid.lows))
        for query_row, query, lower_bounds in zip(
            batch.select(["query_id", "assured"]).to_pylist(),
            queries,
            batch_lower_bounds,
        ):
            nearest = nearest_in_bound_order(
                query, lower_bounds, query_row["assured"], ids, vectors, k
            )
            hits += [
                (query_row["query_id"], vec_id, -distance)
                for distance, vec_id in nearest
            ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, len(_HITS_SCHEMA)).T), _HITS_SCHEMA
    )


def _map_tiles(
    pages: DataFrame,
    blocks: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup vectors and queries by `page` and `block`, and apply `func` where both sides are non-empty."""

    def process_tile(page: pa.Table, block: pa.Table) -> pa.Table:
        return (
            func(page, block)
            if page.num_rows and block.num_rows
            else schema.empty_table()
        )

    tiles = pages.groupBy("page", "block").cogroup(blocks.groupBy("page", "block"))
    return tiles.applyInArrow(process_tile, from_arrow_schema(schema))


def _explode_range(count: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count).cast("int") - 1))


def _query_block_id(num_blocks: Column | int) -> Column:
    return F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).cast("int")


def find_candidate_pages(
    index: ApproximationFile, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Use only the cells to find each `page` that may hold a vector within `assured`, a query's kth distance bound."""
    num_blocks = queries.count() // block_rows + 1
    cells = index.rows.select(
        "page", "vec_id", "cells", _explode_range(num_blocks).alias("block")
    )
    query_blocks = queries.select(
        "*",
        _query_block_id(num_blocks).alias("block"),
        _explode_range(index.pages).alias("page"),
    )
    bounds = stored(
        _map_tiles(
            cells,
            query_blocks,
            partial(_scan_cells, index.grid, k),
            _PAGE_BOUNDS_SCHEMA,
        ),
        "page-bounds",
    )

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("upper"))
    ranked_bounds = bounds.select(
        "query_id", F.explode("uppers").alias("upper")
    ).withColumn("place", rank)
    kth_upper_bound = (
        F.when(F.count("*") == k, F.max("upper"))
        .otherwise(float("inf"))
        .alias("assured")
    )
    max_distances = (
        ranked_bounds.where(F.col("place") <= k)
        .groupBy("query_id")
        .agg(kth_upper_bound)
    )
    return (
        bounds.join(max_distances, "query_id")
        .where("lower <= assured")
        .select("query_id", "page", "assured")
    )


def top_inner_products(
    index: ApproximationFile, queries: DataFrame, k: int, block_components: int = 2**20
) -> DataFrame:
    """Return the top `k` matches for each query (`vec_id`, `vector`) as `query_id`, `rank`, `vec_id` and `score`.

    The row with the query's own id is excluded, and ties go to the smaller id. A query returns fewer rows if there are
    fewer candidates, and none if its vector fails the validation used for indexing. Hot pages are replicated once per
    block of queries that need them, and each task emits only its local top-k hits rather than all candidate pairs.
    """
    if not 1 <= k <= index.max_k:
        raise ValueError(f"this file serves 1 to {index.max_k} results per query")
    valid_queries = stored(
        _filter_valid_vectors(queries).toDF("query_id", "query"), "queries"
    )
    block_rows = max(block_components // max(len(index.grid.lows), 1), 1)
    candidate_pages = stored(
        find_candidate_pages(index, valid_queries, k, block_rows), "page-visits"
    )

    block_counts = stored(
        candidate_pages.groupBy("page").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        ),
        "page-demand",
    )
    page_queries = salted_left_join(
        candidate_pages, block_counts, ["page"], ["query_id"]
    ).join(valid_queries, "query_id")
    pages = (
        index.rows.join(block_counts, "page")
        .withColumn("block", _explode_range(F.col("blocks")))
        .drop("blocks")
    )
    query_blocks = page_queries.withColumn(
        "block", _query_block_id(F.col("blocks"))
    ).drop("blocks")
    hits = _map_tiles(
        pages, query_blocks, partial(_read_exact, index.grid, k), _HITS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
