"""An exact Jaccard similarity self-join over word shingles, using signature trees.

Each tree is small enough for a single task. Four lossless steps determine what the trees contain and which pairs of
trees are compared:

1. Documents with identical shingle sets are collapsed into one node.
2. A prefilter drops documents that share too few of their lowest-hashed shingles with any other document.
3. Shingles that occur in exactly the same documents are merged into one weighted token.
4. Prefix filtering: two sets can only match if their prefixes (their rarest tokens) overlap. Sets are sharded by a
   prefix token, each shard forms a tree, and two trees are compared only if their prefixes overlap.

A very large cluster of near-duplicates would require comparing all pairs of its trees. To avoid this, they are first
compared with just one of them, the hub. A large component found this way is called a core. Trees in the same core are
not compared again, since additional links would not change the components.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from streamlens.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
    split_words,
)
from streamlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    numbers,
)
from streamlens.llm.components import UnionFind, connected_components
from streamlens.llm.signature_tree import TokenSets, find_similar_pairs
from streamlens.llm.tables import broadcast_if_small, save, select_texts
from streamlens.operators.joins import null_safe_join

# Extra percentage of a set that the prefilter reads beyond what a match may lack. Higher values drop more boilerplate.
_PREFILTER_MARGIN = 8
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def jaccard_components(
    docs: DataFrame,
    *,
    n_words: int = 5,
    percent: int = 80,
    shard_sets: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Link rows of (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``n_words`` consecutive words, ASCII-lowercased; a shorter text is a single shingle. Returns, for
    each row, ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).
    ``count_links`` adds ``n_links``, which takes time quadratic in the size of a near-duplicate cluster. Pairs are
    never materialised, and a task holds at most two trees of about ``shard_sets`` sets each.

    A text that is null or has no words has an empty set and is never linked; the same applies to a row with a null id.
    Rows that share an id are treated as one document, using the largest of their sets. Long texts are not truncated.
    """
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity lies above 0 and up to 100 percent"
        )
    texts = select_texts(docs).dropna()
    summarise = partial(_summarise_shingle_sets, n_words=n_words, percent=percent)
    summaries = save(
        map_batches(
            texts, summarise, "doc_id long, size long, digest binary, head array<long>"
        )
    )
    documents = save(
        summaries.groupBy("doc_id")
        .agg(F.max(struct("size", "digest")).alias("set"), F.count("*").alias("n_rows"))
        .select("doc_id", "set.*", "n_rows")
    )
    group_aggs = [
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.max("n_rows").alias("n_rows"),
    ]
    exact_groups = save(
        documents.filter("size > 0").groupBy("digest", "size").agg(*group_aggs)
    )

    candidates = _prefilter_candidates(summaries, exact_groups, percent)
    sets = _build_token_sets(texts, candidates, n_words, percent)
    trees = _build_trees(sets.withColumn("core", lit(None).cast("long")), shard_sets)
    hub_links = []
    if not count_links and trees.filter("is_hub").count():
        hub_components = connected_components(
            _join_trees(trees, col("is_hub"), percent)
        )
        trees = _build_trees(
            sets.join(
                _find_core_components(hub_components, shard_sets), "node", "left"
            ),
            shard_sets,
        )
        hub_links.append(hub_components)
    links = save(_join_trees(trees, lit(True), percent))
    components = connected_components(
        reduce(DataFrame.union, hub_links, links.select("node", "other"))
    )

    group_results = exact_groups.drop("size").join(components, "node", "left")
    count_columns = []
    if count_links:
        group_results = group_results.join(
            links.groupBy("node").agg(F.sum("degree").alias("degree")), "node", "left"
        )
        count_columns.append(
            (coalesce("copies", lit(1)) - 1 + coalesce("degree", lit(0))).alias(
                "n_links"
            )
        )
    return (
        select_texts(docs)
        .join(documents.join(group_results, "digest"), "doc_id", "left")
        .select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce("component_id", "node", "doc_id").alias("component_id"),
            *count_columns,
        )
    )


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    vocabulary, word_ids, word_counts = split_words(pc.ascii_lower(texts))
    vocab_bytes = numbers(vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    # Zero-pad after each text so that one shorter than n_words still yields a single shingle.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), n_words), 0)
    hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
    for shift in range(n_words):
        hashes = hashes * _WORD_HASH_MULTIPLIER + padded[shift : shift + len(hashes)]
    hashes = splitmix64(hashes).view(np.int64)
    counts = np.maximum(word_counts - n_words + 1, np.minimum(word_counts, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(lengths_to_offsets(word_counts + n_words), counts)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def _summarise_shingle_sets(
    batch: pa.RecordBatch, n_words: int, percent: int
) -> Columns:
    sets = shingle_sets(batch["text"], n_words)
    heads = [
        hashes[
            : len(hashes) * (100 - percent) // 100
            + len(hashes) * _PREFILTER_MARGIN // 100
            + 1
        ]
        for hashes in sets
    ]
    head_array = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.array(list(map(len, heads)))), np.concatenate(heads)
    )
    return (
        batch["doc_id"],
        list(map(len, sets)),
        list(map(xxhash.xxh3_128_digest, sets)),
        head_array,
    )


def _prefilter_candidates(
    summaries: DataFrame, exact_groups: DataFrame, percent: int
) -> DataFrame:
    """Return the exact-duplicate groups that may have a match, based on each set's head (its lowest hashes).

    A match lacks at most ``100 - percent`` percent of a set, so the first k shared shingles lie within that many
    positions plus k in both sets. Heads are long enough for k to be ``_PREFILTER_MARGIN`` percent of the smaller set.
    Only one representative per group is used, so exact duplicates alone do not make a group a candidate.
    """
    representatives = summaries.join(
        broadcast_if_small(exact_groups.select(col("node").alias("doc_id"))),
        "doc_id",
        "left_semi",
    )
    by_shingle = representatives.select(
        explode("head").alias("shingle"), "doc_id"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    ).filter("n = 1")
    unique_counts = unique_shingles.groupBy("node").agg(F.count("*").alias("n_private"))
    head_size = expr(
        f"least(size, size * {100 - percent} div 100 + size * {_PREFILTER_MARGIN} div 100 + 1)"
    )
    min_overlap = expr(f"(size * {percent} div 100) * {_PREFILTER_MARGIN} div 100 + 1")
    is_candidate = (head_size - coalesce("n_private", lit(0)) >= min_overlap) | (
        col("n_rows") > 1
    )
    return save(
        exact_groups.join(unique_counts, "node", "left")
        .filter(is_candidate)
        .select("node", "digest", "size", "copies")
    )


def _build_token_sets(
    texts: DataFrame, candidates: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Build each candidate's shared ``tokens`` and ``weights`` (rarest first), ``prefix`` and shard key (``home``).

    ``reach`` is the size of the largest set that the candidate has enough shared shingles to match.
    """

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], n_words)
        return batch["doc_id"], list(map(xxhash.xxh3_128_digest, sets)), sets

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(col("node").alias("doc_id"))),
        "doc_id",
        "left_semi",
    )
    shingled = map_batches(
        candidate_texts,
        compute_shingles,
        "node long, digest binary, shingles array<long>",
    )
    sets = save(
        shingled.join(candidates, ["node", "digest"], "left_semi").dropDuplicates(
            ["node", "digest"]
        )
    )
    postings = sets.select("node", explode("shingles").alias("shingle"))
    token_aggs = [
        F.count("*").alias("n_sets"),
        bit_xor(xxhash64("node")).alias("token"),
    ]
    tokens = save(postings.groupBy("shingle").agg(*token_aggs).filter("n_sets > 1"))

    weighted = (
        postings.join(tokens, "shingle")
        .groupBy("node", "n_sets", "token")
        .agg(F.count("*").alias("weight"))
    )
    rarest_first = sort_array(collect_list(struct("n_sets", "token", "weight"))).alias(
        "shared"
    )
    shared_tokens = (
        weighted.groupBy("node")
        .agg(rarest_first, F.sum("weight").alias("n_shared"))
        .join(candidates, "node")
    )

    # A token is in the prefix if it and the more frequent tokens could still reach the minimum overlap for a match.
    slack = col("n_shared") * 100 - col("size") * percent
    prefix_length = aggregate(
        "shared.weight",
        array(slack, lit(0)),
        lambda acc, weight: array(
            acc[0] - weight * 100, acc[1] + (acc[0] >= 0).cast("long")
        ),
        lambda acc: acc[1].cast("int"),
    )
    # Shard by a frequent prefix token, since sets in the same cluster are most likely to agree on it.
    ranked = transform(
        "prefix", lambda t: struct(floor(log2(t["n_sets"])), t["token"].alias("token"))
    )
    return save(
        shared_tokens.filter(slack >= 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length))
        .withColumns({"tokens": col("shared.token"), "weights": col("shared.weight")})
        .select(
            "node",
            struct("size", "node", "copies", "tokens", "weights").alias("set"),
            expr(f"n_shared * {100 + percent} div {percent} - size").alias("reach"),
            col("prefix.token").alias("prefix"),
            array_max(ranked)["token"].alias("home"),
        )
    )


def _build_trees(sets: DataFrame, shard_sets: int) -> DataFrame:
    """Hash-partition each (``home``, ``core``) group into trees, one row each. The first of several is the hub."""
    grouped = sets.withColumn("group", xxhash64("home", "core"))
    shard_counts = save(
        grouped.groupBy("group").agg(ceil(F.count("*") / shard_sets).alias("shards"))
    )
    shard_index = pmod(xxhash64("node"), "shards")
    shard = xxhash64("group", shard_index)
    is_hub = (col("shards") > 1) & (shard_index == 0)
    return save(
        grouped.join(shard_counts, "group")
        .groupBy(shard.alias("shard"), is_hub.alias("is_hub"), "core")
        .agg(
            sort_array(collect_list("set")).alias("sets"),
            array_distinct(flatten(collect_list("prefix"))).alias("prefixes"),
            F.min("set.size").alias("smallest"),
            F.max("reach").alias("reach"),
        )
    )


def _find_core_components(components: DataFrame, shard_sets: int) -> DataFrame:
    """Return the ``core`` of each ``node`` whose component is large enough to fill a tree."""
    large_components = save(
        components.groupBy("component_id").count().filter(col("count") >= shard_sets)
    )
    return components.join(
        large_components, "component_id", "left_semi"
    ).withColumnRenamed("component_id", "core")


def _join_trees(trees: DataFrame, is_probe: Column, percent: int) -> DataFrame:
    """Compare each tree selected by ``is_probe`` with the trees that may match it, excluding those in the same core.

    Returns one row per linked set and tree pair: ``node``, its ``degree`` within that pair, and ``other``, the
    minimum node it is connected to.
    """
    index = trees.select(
        "shard",
        "core",
        "smallest",
        "reach",
        "is_hub",
        explode("prefixes").alias("token"),
    )
    targets = index.select(
        "token", *(col(name).alias(f"guest_{name}") for name in index.columns[:4])
    )
    # Join on cores before joining on trees, so that pairs within a core are never enumerated.
    probes = index.filter(is_probe).join(
        targets.select("token", "guest_core").distinct(), "token"
    )
    prefix_matches = null_safe_join(
        probes.filter("(core = guest_core) IS NOT TRUE"),
        targets,
        ["token", "guest_core"],
    )
    pair_key = least("shard", "guest_shard").alias("shard"), greatest(
        "shard", "guest_shard"
    ).alias("facing")
    candidate_pairs = (
        prefix_matches.filter("reach >= guest_smallest AND guest_reach >= smallest")
        .select(*pair_key)
        .distinct()
    )

    right_trees = trees.select(
        col("shard").alias("facing"), col("sets").alias("facing_sets")
    )
    pairs = candidate_pairs.join(trees.select("shard", "sets"), "shard").join(
        right_trees, "facing"
    )
    rows = pairs.select(
        "sets",
        when(col("shard") != col("facing"), col("facing_sets")).alias("facing_sets"),
    )
    return map_partitions(
        rows,
        partial(_traverse_tree_pairs, percent=percent),
        "node long, other long, degree long",
    )


def _traverse_tree_pairs(batches: Batches, percent: int) -> Iterator[Columns]:
    for batch in batches:
        tree_pairs = zip(batch["sets"], batch["facing_sets"])
        yield tuple(
            np.hstack(
                [
                    _link_sets(left.values, right.values, percent)
                    for left, right in tree_pairs
                ]
            )
        )


def _link_sets(
    left: pa.StructArray, right: pa.StructArray | None, percent: int
) -> np.ndarray:
    members, right_offset = (
        (left, 0) if right is None else (pa.concat_arrays([left, right]), len(left))
    )
    nodes = numbers(members.field("node"))
    copies = numbers(members.field("copies"))
    union_find = UnionFind(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    left_sets = _to_token_sets(left)
    for left_rows, right_rows in find_similar_pairs(
        left_sets, left_sets if right is None else _to_token_sets(right), percent
    ):
        union_find.link(left_rows, right_offset + right_rows)
        np.add.at(degrees, left_rows, copies[right_offset + right_rows])
        np.add.at(degrees, right_offset + right_rows, copies[left_rows])
    return np.stack([nodes, union_find.least(nodes), degrees])[:, degrees > 0]


def _to_token_sets(members: pa.StructArray) -> TokenSets:
    tokens = members.field("tokens")
    weights = members.field("weights")
    offsets = lengths_to_offsets(numbers(tokens.value_lengths()))
    return TokenSets(
        numbers(members.field("size")),
        offsets,
        numbers(tokens.flatten()),
        numbers(weights.flatten()),
    )
