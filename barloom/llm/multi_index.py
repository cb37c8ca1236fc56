"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the two codes identify a cell. A
query probes cells in order of its summed distance to their two centroids until it has enough
candidates, which are then reranked by exact cosine similarity. The number of candidates needed
depends on the data, so it is calibrated by brute-force search on a sample of the queries. The
codebooks grow with the table to keep cells small, so adding rows does not increase the number of
candidates reranked per query.

A vector is skipped if it or its id is null, or if it is zero or has a null or non-finite
component. Cosine similarity requires equal dimensions, so each dimension is indexed and searched
separately, and its rows are deduplicated by id. A query never matches its own id, and ties go to
the smaller ``vec_id``. Empty input gives no rows. Other columns are ignored.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_record_batch,
    run_start_mask,
    with_arrow_columns,
)
from barloom.llm.tables import bounded_sample, deduplicate_by_key, save_step
from barloom.llm.vectors import TopKMatches, Quantizer, as_matrix, nearest_cells
from barloom.session import get_cpu_bound_task_count

log = logging.getLogger(__name__)

# The table of cell sizes is collected and broadcast, and has at most MAX_CENTROIDS ** 2 rows.
MAX_CENTROIDS = 2048

_CODEBOOK_SIZES = (64, 128, 256, 512, 1024, MAX_CENTROIDS)
_MATCHES_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"
_PROBES_SCHEMA = "probes ARRAY<STRUCT<block LONG, cells ARRAY<INT>>>"
_QUERY_BATCH_SIZE = 64
_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MultiIndex:
    """``entries`` holds the ``vec_id``, ``embedding`` and ``cell`` of every valid vector."""

    quantizer: Quantizer
    cell_sizes: np.ndarray
    entries: DataFrame


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run ``search`` for every query against the vectors of the same dimension."""
    dimensions = sorted(_count_by_dimension(queries)) or [1]
    results = (
        search(build_index(vectors, n_dimensions=n), queries, k) for n in dimensions
    )
    return reduce(lambda a, b: a.unionByName(b), results)


def build_index(
    vectors: DataFrame,
    n_centroids: int | None = None,
    max_sample: int = 20_000,
    seed: int = 0,
    rows_per_cell: int = 64,
    n_dimensions: int | None = None,
) -> MultiIndex:
    """Fit both codebooks on at most ``max_sample`` rows and assign every row to a cell.

    By default, ``n_centroids`` is doubled until a typical row's cell has about ``rows_per_cell``
    rows. ``n_dimensions`` defaults to the most common one, with a warning if there are others.
    """
    if n_centroids is not None and not 1 <= n_centroids <= MAX_CENTROIDS:
        raise ValueError(f"n_centroids must be from 1 to {MAX_CENTROIDS}")
    dimension_counts = _count_by_dimension(vectors)
    if n_dimensions is None:
        n_dimensions = max(
            sorted(dimension_counts), key=dimension_counts.get, default=1
        )
        if len(dimension_counts) > 1:
            log.warning(
                "Indexing only length %d. Vectors by length: %s",
                n_dimensions,
                dimension_counts,
            )
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == n_dimensions
    )
    n_rows = dimension_counts.get(n_dimensions, 0)

    sample_hash = F.xxhash64(F.lit(seed), "vec_id", "embedding")
    sample = bounded_sample(valid_vectors, n_rows, max_sample, sample_hash).toArrow()[
        "embedding"
    ]
    codebook_sizes = [n_centroids] if n_centroids else _CODEBOOK_SIZES
    quantizer = Quantizer.grow(
        as_matrix(sample, n_dimensions), codebook_sizes, rows_per_cell / (n_rows + 1)
    )

    entries = with_arrow_columns(
        deduplicate_by_key(valid_vectors, "vec_id", "embedding"),
        "embedding",
        lambda embeddings: [quantizer.cells(embeddings)],
        "cell INT",
        _VECTOR_BATCH_SIZE * n_dimensions,
    )
    entries = save_step(entries)
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(quantizer.n_cells, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(quantizer, cell_sizes, entries)


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    n_candidates: int | None = None,
    max_rows_per_task: int = 20_000,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    By default, ``calibrate_n_candidates`` chooses ``n_candidates``. Entries are partitioned into
    blocks by cell, with large cells spanning several blocks. Each task ranks one block for one
    group of the queries that probe it, and neither side greatly exceeds ``max_rows_per_task`` rows.
    """
    n_dimensions = index.quantizer.n_dimensions
    arrow_schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)
    n_candidates = max(n_candidates or calibrate_n_candidates(index, queries, k), k + 1)
    n_tasks = get_cpu_bound_task_count(queries.sparkSession)
    block_rows = min(max_rows_per_task, int(index.cell_sizes.sum()) // n_tasks + 1)
    probe_plans = save_step(_plan_probes(index, queries, n_candidates, block_rows))
    probes = probe_plans.select("vec_id", F.inline("probes"))

    def rank_block(block_probes: pa.Table, entries: pa.Table) -> pa.Table:
        matches = _rerank(block_probes, entries, n_dimensions, k)
        return pa.Table.from_batches([to_record_batch(matches, arrow_schema)])

    # Replicate each block once per group of queries that probe it. Unprobed blocks are dropped.
    n_groups = F.ceil(F.count("*") / max_rows_per_task).alias("n_groups")
    group_counts = save_step(probes.groupBy("block").agg(n_groups))
    salted_probes = (
        probes.join(group_counts, "block")
        .selectExpr(*probes.columns, "pmod(xxhash64(vec_id), n_groups) AS group")
        .join(probe_plans.drop("probes"), "vec_id")
    )
    blocks = _partition_into_blocks(index, block_rows)
    entries = blocks.join(group_counts, "block").selectExpr(
        *blocks.columns, "explode(sequence(0L, n_groups - 1)) AS group"
    )
    cogrouped = salted_probes.groupBy("block", "group").cogroup(
        entries.groupBy("block", "group")
    )
    return _rank_top_k(cogrouped.applyInArrow(rank_block, _MATCHES_SCHEMA), k)


def calibrate_n_candidates(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    max_queries: int = 256,
) -> int:
    """Return the smallest number of candidates that achieves the target ``recall`` on a sample
    of the queries."""
    sample = _sample_queries(index, queries, max_queries, seed=1)
    ground_truth = F.broadcast(_brute_force_search(index, sample, k))
    ground_truth = (
        index.entries.select("vec_id", "cell").join(ground_truth, "vec_id").toArrow()
    )
    if not len(ground_truth):
        return k + 1
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    sizes, depths = index.cell_sizes.tolist(), []
    distances = index.quantizer.distances(sample["embedding"])
    for query_id, *query_dists in zip(sample["vec_id"].to_numpy(), *distances):
        pending_cells = cells[query_ids == query_id].tolist()
        n_seen = 0
        probe_order = nearest_cells(*query_dists)
        while pending_cells:
            cell = next(probe_order)
            while cell in pending_cells:
                pending_cells.remove(cell)
                depths.append(n_seen + 1)
            n_seen += sizes[cell]
    n_candidates = int(np.quantile(depths, recall, method="higher"))
    measured_recall = np.mean(np.array(depths) <= n_candidates)
    log.info(
        "%d of %d entries give a recall of %.3f",
        n_candidates,
        sum(sizes),
        measured_recall,
    )
    return n_candidates


def measure_recall(
    index: MultiIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 1000,
) -> float:
    """Return the recall of ``results`` against brute-force search on a fresh query sample."""
    ground_truth = _brute_force_search(
        index, _sample_queries(index, queries, max_queries, seed=2), k
    )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left").fillna(0, "hit")
    return joined.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _partition_into_blocks(index: MultiIndex, block_rows: int) -> DataFrame:
    """Assign entries to blocks of about ``block_rows`` rows, by cell and then by hash within it."""
    sizes = index.cell_sizes
    offsets = lengths_to_offsets(index.cell_sizes)
    nonempty_cells = np.flatnonzero(sizes).astype(np.int32)
    table = pa.table(
        {
            "cell": nonempty_cells,
            "start": offsets[nonempty_cells],
            "size": sizes[nonempty_cells],
        }
    )
    cells = index.entries.sparkSession.createDataFrame(table)
    return index.entries.join(F.broadcast(cells), "cell").selectExpr(
        "vec_id AS id",
        "embedding AS vector",
        "cell",
        f"(start + pmod(xxhash64(cell, vec_id), size)) div {block_rows} AS block",
    )


def _plan_probes(
    index: MultiIndex, queries: DataFrame, n_candidates: int, block_rows: int
) -> DataFrame:
    """Add ``probes`` to each query, listing every ``block`` to probe and the ``cells`` in it."""
    quantizer = index.quantizer
    offsets = lengths_to_offsets(index.cell_sizes)

    def compute_probes(embeddings: pa.Array) -> list[pa.Array]:
        distances = zip(*quantizer.distances(embeddings))
        cells_by_query = [
            _select_probe_cells(*dists, memoryview(offsets), n_candidates)
            for dists in distances
        ]
        return [_group_probes_by_block(cells_by_query, offsets, block_rows)]

    n_tasks = get_cpu_bound_task_count(queries.sparkSession)
    repartitioned = _filter_valid_queries(index, queries).repartition(n_tasks, "vec_id")
    deduplicated = deduplicate_by_key(repartitioned, "vec_id", "embedding")
    slice_size = _QUERY_BATCH_SIZE * quantizer.n_dimensions
    return with_arrow_columns(
        deduplicated, "embedding", compute_probes, _PROBES_SCHEMA, slice_size
    )


def _select_probe_cells(
    first_dists: np.ndarray,
    second_dists: np.ndarray,
    offsets: Sequence[int],
    n_needed: int,
) -> list:
    """Select the nearest non-empty cells until they hold at least ``n_needed`` entries in total."""
    cells, n_needed = [], min(n_needed, offsets[-1])
    for cell in nearest_cells(first_dists, second_dists):
        if n_needed <= 0:
            break
        if size := offsets[cell + 1] - offsets[cell]:
            cells.append(cell)
            n_needed -= size
    return cells


def _group_probes_by_block(
    cells_by_query: list[list[int]], offsets: np.ndarray, block_rows: int
) -> pa.Array:
    """Group each query's cells by block, listing a cell under every block that it spans."""
    cells = np.array(
        [cell for query_cells in cells_by_query for cell in sorted(query_cells)],
        np.int64,
    )
    query_indices = np.repeat(
        np.arange(len(cells_by_query)),
        [len(query_cells) for query_cells in cells_by_query],
    )
    first_blocks = offsets[cells] // block_rows
    n_blocks = (offsets[cells + 1] - 1) // block_rows - first_blocks + 1
    blocks = concat_ranges(first_blocks, n_blocks)
    query_indices = np.repeat(query_indices, n_blocks)
    run_starts = np.flatnonzero(run_start_mask(query_indices, blocks))
    cell_lists = to_list_array(
        np.append(run_starts, len(blocks)), np.repeat(cells, n_blocks)
    )
    probes = pa.StructArray.from_arrays(
        [blocks[run_starts], cell_lists], ["block", "cells"]
    )
    return to_list_array(
        np.searchsorted(query_indices[run_starts], np.arange(len(cells_by_query) + 1)),
        probes,
    )


def _rerank(
    probes: pa.Table, entries: pa.Table, n_dimensions: int, k: int
) -> list[np.ndarray]:
    """Score each cell's entries against the queries that probe it, keeping ``k`` per query."""
    top_k = TopKMatches(
        probes["vec_id"].to_numpy(), as_matrix(probes["embedding"], n_dimensions), k
    )
    entries = entries.sort_by("cell")
    ids = entries["id"].to_numpy()
    vectors = as_matrix(entries["vector"], n_dimensions)
    probed_cells = pc.list_flatten(probes["cells"]).to_numpy()
    query_indices = np.repeat(
        np.arange(len(probes)), pc.list_value_length(probes["cells"]).to_numpy()
    )
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_indices = query_indices[order]

    cells, cell_starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    bounds = np.searchsorted(probed_cells, cells), np.searchsorted(
        probed_cells, cells, "right"
    )
    for start, end, low, high in zip(
        cell_starts, [*cell_starts[1:], len(ids)], *bounds
    ):
        top_k.offer(query_indices[low:high], ids[start:end], vectors[start:end])
    return top_k.columns()


def _brute_force_search(index: MultiIndex, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded set of queries in one pass over all entries."""
    n_dimensions = index.quantizer.n_dimensions
    arrow_schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)
    query_ids = sample["vec_id"].to_numpy()
    queries = as_matrix(sample["embedding"], n_dimensions)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKMatches(query_ids, queries, k)
        for batch in batches:
            vectors = as_matrix(batch["embedding"], n_dimensions)
            top_k.offer(np.arange(len(queries)), batch["vec_id"].to_numpy(), vectors)
        yield to_record_batch(top_k.columns(), arrow_schema)

    return _rank_top_k(index.entries.mapInArrow(scan_partition, _MATCHES_SCHEMA), k)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _sample_queries(
    index: MultiIndex, queries: DataFrame, limit: int, seed: int
) -> pa.Table:
    valid_queries = _filter_valid_queries(index, queries)
    sample_hash = F.xxhash64(F.lit(seed), "vec_id")
    sample = bounded_sample(valid_queries, valid_queries.count(), limit, sample_hash)
    return deduplicate_by_key(sample, "vec_id", "embedding").toArrow()


def _count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    return dict(
        _filter_valid_vectors(vectors).groupBy(F.size("embedding")).count().collect()
    )


def _filter_valid_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    return _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.quantizer.n_dimensions
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, so this comparison rejects it too.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")
