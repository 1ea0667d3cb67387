"""Near-duplicate detection for embeddings, using multi-pass sorted-neighbourhood search over random projections.

Each pass sorts the vectors within a label by a key built from the sign bits of random projections, and compares every
vector with the next ``window`` vectors. Vectors with a common direction share many sign bits, so a window covers less
of the key space in dense regions. The search therefore tracks each vector's probability of having missed a match (its
risk) and adds passes until that is small. Where more passes would cost too much, the remaining vectors are compared
with their whole label by brute force. All verified pairs are merged into connected components. A window cannot hold
every match in a dense cluster, so the links within each component are then counted exactly, in tiles.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    product,
    shiftright,
    signum,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from streamlens.llm.arrays import runs
from streamlens.llm.batches import Batches, Columns, map_groups, map_partitions, numbers
from streamlens.llm.components import UnionFind, connected_components
from streamlens.llm.tables import save

_KEY_BITS = 62
_BIT_VALUES = 1 << np.arange(_KEY_BITS)
_WINDOWS_PER_BLOCK = 8
_PASSES_PER_ROUND = 2
_ROW_BITS = 33  # monotonically_increasing_id stores the partition id above these bits


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    window: int = 512,
    recall: float = 0.995,
    seed: int = 0
) -> DataFrame:
    """Link rows of (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether the row has that id). Every link is verified in double precision. Each vector is searched until,
    based on the measured coverage of its windows, a single match exactly at the threshold is found with probability
    ``recall``; closer pairs and larger clusters are found with higher probability.

    A row is never linked if its id, label or vector is null, or its vector is zero or has a null or non-finite
    element. Vectors of different lengths never link. Rows that share an id resolve to the one with the lowest hash.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    vectors = valid_rows.withColumn("digest", digest)

    # Collapse each group of exact duplicates into a single node.
    id_digests = save(vectors.groupBy("vec_id").agg(F.min("digest").alias("digest")))
    exact_groups = save(
        id_digests.groupBy("digest").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    deduplicated = vectors.withColumnRenamed("vec_id", "node").dropDuplicates(
        ["node", "digest"]
    )
    space = struct("label", F.size("embedding").alias("length")).alias("space")
    nodes = save(
        deduplicated.join(exact_groups, ["node", "digest"]).select(
            "node", "copies", space, "embedding"
        )
    )
    components = connected_components(
        _find_links(nodes, threshold, window, recall, seed)
    )
    degrees = _count_links(nodes, components, threshold, 2 * window)

    joined = exact_groups.join(components, "node", "left").join(degrees, "node", "left")
    group_results = joined.select(
        "digest",
        (col("copies") - 1 + coalesce("degree", lit(0))).alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(id_digests.join(group_results, "digest"), "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def estimate_initial_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed for ``recall``, assuming each leading bit halves the vectors down to one window."""
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "the threshold and the recall lie between 0 and 1, and the window is positive"
        )
    if n_vectors <= window + 1:
        return 1
    collision_probability = _bit_collision_probability(threshold) ** math.ceil(
        math.log2(n_vectors / window)
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))


def _bit_collision_probability(cosine: float) -> float:
    return 1 - math.acos(cosine) / math.pi


def _find_links(
    nodes: DataFrame, threshold: float, window: int, recall: float, seed: int
) -> DataFrame:
    """Find links by window passes, then brute force, until no node's miss probability exceeds ``1 - recall``."""
    spaces = save(nodes.groupBy("space").agg(count("*").alias("size")))
    passes = range(
        estimate_initial_passes(
            spaces.agg(F.max("size")).first()[0] or 0, threshold, window, recall
        )
    )
    active_nodes = nodes
    at_risk = nodes.select("node", "space", lit(1.0).alias("risk"))
    links = []
    while passes:
        pass_results = _run_window_passes(active_nodes, threshold, window, passes, seed)
        links.append(pass_results.filter("node != other").select("node", "other"))
        pass_miss_probs = pass_results.groupBy("node", "pass_no").agg(
            F.max("miss").alias("miss")
        )
        miss_probs = pass_miss_probs.groupBy("node").agg(product("miss").alias("miss"))
        risks = at_risk.join(miss_probs, "node").select(
            "node", "space", (col("risk") * col("miss")).alias("risk")
        )
        at_risk = save(risks.filter(col("risk") > 1 - recall))
        if at_risk.isEmpty():
            return reduce(DataFrame.union, links)
        at_risk_counts = at_risk.groupBy("space").agg(count("*").alias("n_at_risk"))
        spaces = save(spaces.select("space", "size").join(at_risk_counts, "space"))
        active_nodes = nodes.join(spaces, "space")
        extra_passes = _estimate_additional_passes(
            at_risk, spaces, passes.stop, window, recall
        )
        passes = range(passes.stop, passes.stop + extra_passes)
    return reduce(
        DataFrame.union,
        [*links, *_find_exact_links(active_nodes, at_risk, threshold, window)],
    )


def _estimate_additional_passes(
    at_risk: DataFrame, spaces: DataFrame, n_completed: int, window: int, recall: float
) -> int:
    """Return the number of extra passes that minimises comparisons, including brute force for nodes still at risk."""
    passes_needed = (
        try_divide(lit(n_completed * math.log1p(-recall)), log("risk")) - n_completed
    )
    n_rows, max_size = spaces.agg(F.sum("size"), F.max("size")).first()
    # Cap the estimate: this many passes already cost more than comparing all pairs.
    passes_needed = greatest(ceil(least(passes_needed, lit(max_size / window))), lit(1))
    exact_costs = (
        at_risk.join(spaces, "space")
        .groupBy(passes_needed.alias("passes"))
        .agg(F.sum("size"))
        .collect()
    )
    exact_costs = [(0, 0), *sorted(map(tuple, exact_costs))]
    savings = accumulate(cost for _, cost in exact_costs)
    return min(
        (passes * 2 * window * n_rows - saving, passes)
        for (passes, _), saving in zip(exact_costs, savings)
    )[1]


def _run_window_passes(
    nodes: DataFrame, threshold: float, window: int, passes: range, seed: int
) -> DataFrame:
    """Return, per ``pass_no`` and ``node``, an ``other`` node connected by verified links and the ``miss`` probability.

    A node that falls in two blocks has two rows; the higher probability applies. Passes run in small rounds to limit
    how many copies of the vectors exist at once.
    """
    keys = map_partitions(
        nodes.select("node", xxhash64("space").alias("space_key"), "embedding"),
        partial(_compute_sort_keys, passes=passes, seed=seed),
        "pass_no int, space_key long, key long, node long",
    )
    ranked = _with_global_rank(keys)

    # Overlap each block with the first window of the next, so its last rows are compared with a full window.
    block_size = lit(window * _WINDOWS_PER_BLOCK)
    rank = col("rank")
    blocks = array(
        *(
            call_function("div", position, block_size)
            for position in (rank, rank - window)
        )
    )
    block = explode(array_distinct(blocks)).alias("block")
    compare = partial(_compare_windows, threshold=threshold, window=window)
    results = []
    for first_pass in passes[::_PASSES_PER_ROUND]:
        joined = ranked.filter(
            col("pass_no").between(first_pass, first_pass + _PASSES_PER_ROUND - 1)
        ).join(nodes, "node")
        rows = joined.select(
            block,
            "rank",
            "pass_no",
            "key",
            "node",
            to_json("space").alias("space"),
            "embedding",
        )
        results.append(
            save(
                map_groups(
                    rows,
                    "block",
                    compare,
                    "pass_no int, node long, other long, miss double",
                )
            )
        )
    return reduce(DataFrame.union, results)


def _compute_sort_keys(batches: Batches, passes: range, seed: int) -> Iterator[Columns]:
    for batch in batches:
        lengths = numbers(batch["embedding"].value_lengths())
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            vectors = _normalise_embeddings(rows["embedding"])
            for pass_no in passes:
                planes = np.random.default_rng([seed, pass_no]).standard_normal(
                    (length, _KEY_BITS)
                )
                yield np.full(len(rows), pass_no), rows["space_key"], (
                    vectors @ planes > 0
                ) @ _BIT_VALUES, rows["node"]


def _with_global_rank(keys: DataFrame) -> DataFrame:
    """Add a global ``rank``, ordering by all columns so that range partitioning can split even a run of equal keys."""
    ordered = save(
        keys.orderBy(*keys.columns)
        .drop("space_key")
        .withColumn("at", monotonically_increasing_id())
    )
    with_partition = ordered.withColumn("part", shiftright("at", _ROW_BITS))
    partition_sizes = sorted(with_partition.groupBy("part").count().collect())
    offsets = zip(
        (part for part, _ in partition_sizes),
        accumulate((size for _, size in partition_sizes), initial=0),
    )
    first_ranks = keys.sparkSession.createDataFrame(
        list(offsets), "part long, first_rank long"
    )
    rank = col("first_rank") + col("at") % (1 << _ROW_BITS)
    return with_partition.join(broadcast(first_ranks), "part").select(
        "pass_no", "key", "node", rank.alias("rank")
    )


def _compare_windows(batch: pa.RecordBatch, threshold: float, window: int) -> Columns:
    batch = batch.sort_by([("block", "ascending"), ("rank", "ascending")])
    union_find = UnionFind(len(batch))
    keys = numbers(batch["key"])
    miss_probs = np.zeros(len(batch))
    for offset, size in zip(
        *runs(*(numbers(batch[name]) for name in ("block", "pass_no", "space")))
    ):
        vectors = _normalise_embeddings(batch["embedding"].slice(offset, size))
        miss_probs[offset : offset + size] = _miss_probabilities(
            keys[offset : offset + size], threshold, window
        )
        for start in range(0, size, window):
            similarities = (
                vectors[start : start + window] @ vectors[start : start + 2 * window].T
            )
            left, right = np.nonzero(
                np.tril(np.triu(similarities >= threshold, 1), window)
            )
            union_find.link(offset + start + left, offset + start + right)
    return (
        batch["pass_no"],
        batch["node"],
        union_find.least(numbers(batch["node"])),
        miss_probs,
    )


def _miss_probabilities(keys: np.ndarray, threshold: float, window: int) -> np.ndarray:
    """Estimate each row's probability of missing a match in this pass.

    A match is guaranteed to be found if it shares a longer key prefix with the row than the rows one window away do.
    """
    prefix_bits = _KEY_BITS - np.searchsorted(
        _BIT_VALUES, keys[:-window] ^ keys[window:], side="right"
    )
    boundary_probs = np.where(
        prefix_bits < _KEY_BITS,
        1 - _bit_collision_probability(threshold) ** (prefix_bits + 1),
        1,
    )
    miss_probs = np.zeros(len(keys))
    miss_probs[:-window] = boundary_probs
    miss_probs[window:] = np.maximum(miss_probs[window:], boundary_probs)
    return miss_probs


def _find_exact_links(
    nodes: DataFrame, at_risk: DataFrame, threshold: float, window: int
) -> Iterator[DataFrame]:
    """Yield links that connect each at-risk node to all its matches, found by brute force.

    Each round compares one block of at-risk nodes with every block in the same space (label and vector length).
    """
    block_size = window * _WINDOWS_PER_BLOCK
    nodes = nodes.withColumns(
        {
            "blocks": ceil(col("size") / block_size),
            "turns": ceil(col("n_at_risk") / block_size),
        }
    )
    queries = nodes.join(at_risk, "node", "left_semi").withColumn("seeks", lit(True))
    candidates = nodes.withColumns(
        {"seeks": lit(False), "block": pmod(xxhash64("node"), "blocks")}
    )
    tile = xxhash64("space", "block").alias("tile")
    space = to_json("space").alias("space")
    compare = partial(_compare_tiles, threshold=threshold, window=window)
    for round_no in range(nodes.agg(F.max("turns")).first()[0]):
        round_queries = queries.filter(pmod(xxhash64("node"), "turns") == round_no)
        replicated_queries = round_queries.withColumn(
            "block", explode(expr("sequence(0, blocks - 1)"))
        )
        tiles = replicated_queries.unionByName(
            candidates.filter(col("turns") > round_no)
        )
        rows = tiles.select(tile, space, "seeks", "node", "embedding")
        yield save(
            map_groups(rows, "tile", compare, "node long, other long").filter(
                "node != other"
            )
        )


def _compare_tiles(batch: pa.RecordBatch, threshold: float, window: int) -> Columns:
    batch = batch.sort_by(
        [("tile", "ascending"), ("space", "ascending"), ("seeks", "ascending")]
    )
    union_find = UnionFind(len(batch))
    is_query = numbers(batch["seeks"])
    for offset, size in zip(*runs(numbers(batch["tile"]), numbers(batch["space"]))):
        vectors = _normalise_embeddings(batch["embedding"].slice(offset, size))
        n_candidates = size - is_query[offset : offset + size].sum()
        for start in range(n_candidates, size, window):
            left, right = np.nonzero(
                vectors[start : start + window] @ vectors[:n_candidates].T >= threshold
            )
            union_find.link(offset + start + left, offset + right)
    return batch["node"], union_find.least(numbers(batch["node"]))


def _count_links(
    nodes: DataFrame, components: DataFrame, threshold: float, shard_size: int
) -> DataFrame:
    """Compute the ``degree`` of each linked ``node``. Large components are sharded, with one tile per shard pair."""
    shard_counts = save(
        components.groupBy("component_id").agg(
            ceil((count("*") + 1) / shard_size).alias("shards")
        )
    )
    members = components.union(
        shard_counts.select(col("component_id").alias("node"), "component_id")
    )
    sharded = nodes.join(
        members.join(shard_counts, "component_id"), "node"
    ).withColumns(
        {
            "shard": pmod(xxhash64("node"), "shards"),
            "facing": explode(expr("sequence(0, shards - 1)")),
        }
    )
    tile = xxhash64(
        "component_id", least("shard", "facing"), greatest("shard", "facing")
    )
    side = signum(col("shard") - col("facing"))
    tiles = sharded.select(
        tile.alias("tile"),
        "component_id",
        side.alias("side"),
        "node",
        "copies",
        "embedding",
    )
    degrees = map_groups(
        tiles,
        "tile",
        partial(_compute_tile_degrees, threshold=threshold),
        "node long, degree long",
    )
    return degrees.groupBy("node").agg(F.sum("degree").alias("degree"))


def _compute_tile_degrees(batch: pa.RecordBatch, threshold: float) -> Columns:
    batch = batch.sort_by([("tile", "ascending"), ("component_id", "ascending")])
    sides = numbers(batch["side"])
    copies = numbers(batch["copies"])
    degrees = np.zeros(len(batch), np.int64)
    for offset, size in zip(
        *runs(numbers(batch["tile"]), numbers(batch["component_id"]))
    ):
        vectors = _normalise_embeddings(batch["embedding"].slice(offset, size))
        side = sides[offset : offset + size]
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        adjacency = vectors[left] @ vectors[right].T >= threshold
        if not side.any():
            adjacency = np.triu(adjacency, 1)
        degrees[offset + left] += adjacency @ copies[offset + right]
        degrees[offset + right] += copies[offset + left] @ adjacency
    return batch["node"], degrees


def _normalise_embeddings(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        numbers(embeddings.flatten()).astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(
        axis=1, keepdims=True
    )  # rescale first to avoid overflow when squaring
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
