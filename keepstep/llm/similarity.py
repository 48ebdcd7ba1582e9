"""Jaccard similarity self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Exact duplicates are collapsed into one *node*, whose tokens are the MinHash values of its shingles.
2. Each run starts with all nodes in one bucket. A bucket samples 1 / threshold hash functions on average and is split
   by its members' tokens for each one, so a similar pair is expected to collide in one of the child buckets.
3. Small buckets are compared pairwise using sketches. Large buckets are split recursively, unless their members are
   too similar for a split to separate them. Runs are repeated until the target recall is reached.
4. Nodes connected through these buckets form a *candidate group*, whose shingles are compared exactly in tiles of
   bounded size. Each tile emits per-node link counts and a spanning forest rather than all matching pairs.
5. In very large groups, texts that differ only in shingles unique to them, such as a serial number, share a *profile*.
   They are equally similar to every other text, so only one representative per profile is compared in the tiles.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    first,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.frames import union_all
from keepstep.functions.columns import columns
from keepstep.llm.batches import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    iter_groups,
    to_list_array,
    mix64,
    is_run_start,
    parent_indices,
    concat_ranges,
    chunk_by_text_bytes,
)
from keepstep.llm.components import connected_components, local_component_roots
from keepstep.llm.corpus import (
    TEXT_KEY,
    saved,
    text_key,
    valid_utf8_text,
    join_as_struct,
)
from keepstep.operators.joins import broadcast_if_small, join_groups, look_up

_NUM_MINHASHES = 128
_RUNS_PER_BATCH = 8
# The sketch filter rejects pairs more than this many standard errors below the threshold, losing 1 link in 10,000.
_SKETCH_MARGIN, _SKETCH_RECALL = 4, 0.9999
# A large bucket is not split if its members' mean similarity reaches this fraction of the threshold.
_DENSE_SHARE, _DENSITY_BITS = 0.75, 32
_CHUNK_BYTES = 2**19
_SHINGLES_PER_BLOCK = 400_000
_MATRIX_COLUMNS = 2_048
# Up to this many blocks, comparing a whole group is cheaper than deduplicating it by profile. The result is the same.
_LARGE_GROUP_BLOCK_THRESHOLD = 8


@dataclass(frozen=True)
class JoinOptions:
    """Similarity criteria and search parameters for the join.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to be linked.
        shingle_words: Number of lowercased words per shingle. A shorter text forms a single shingle.
        recall: Minimum probability of finding a link exactly at the threshold. More similar pairs have higher recall.
        bucket_limit: Maximum bucket size for pairwise comparison. Also caps the average number of texts per tile side.
        seed: Random seed for path sampling.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_limit: int = 500
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < _SKETCH_RECALL):
            raise ValueError(
                f"The threshold must lie in (0, 1], and the recall between 0 and {_SKETCH_RECALL}"
            )

    def recall_of_run(self, depth: int) -> float:
        """Return the probability that a pair at the threshold still shares a bucket after `depth` splits."""
        whole, fraction = divmod(1 / self.threshold, 1)
        recall = 1.0
        for _ in range(depth):
            recall = 1 - (1 - self.threshold * recall) ** whole * (
                1 - fraction * self.threshold * recall
            )
        return recall


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and the per-text offsets into them."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text's single shingle does not overlap the next text.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.bounds[-1] + width * len(texts), np.uint64)
    padded[concat_ranges(starts, starts + word_counts)] = words.hashes()
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        hashes[concat_ranges(starts, starts + shingle_counts)]
    ), sizes_to_offsets(shingle_counts)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's MinHash `tokens`, `sketch` (one byte per token) and `bits` (one bit per leading token)."""
    multipliers = (
        mix64(np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        shingles, offsets = _hash_shingles(chunk["text"], width)
        rows, hashes32 = np.flatnonzero(np.diff(offsets)), shingles.astype(np.uint32)
        tokens = np.stack(
            [
                np.minimum.reduceat(hashes32 * factor, offsets[rows])
                for factor in multipliers
            ],
            axis=1,
        )
        token_offsets = _NUM_MINHASHES * np.arange(len(rows) + 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                TEXT_KEY: chunk[TEXT_KEY].take(rows),
                "shingles": np.diff(offsets)[rows],
                "tokens": to_list_array(tokens.view(np.int32).ravel(), token_offsets),
                "sketch": to_binary_array(
                    tokens.astype(np.uint8).ravel(), token_offsets
                ),
                "bits": (tokens[:, :_DENSITY_BITS] & 1)
                @ (1 << np.arange(_DENSITY_BITS)),
            }
        )


def _build_nodes(docs: DataFrame, options: JoinOptions) -> Checkpoint:
    """Build one node per distinct text with at least one word. Nodes sort by their minimum ID, nulls last."""
    texts = docs.select("doc_id", text_key(), valid_utf8_text().alias("text"))
    schema = f"{texts.drop('text').schema.toDDL()}, shingles long, tokens array<int>, sketch binary, bits long"
    signatures = texts.mapInArrow(
        partial(_compute_signatures, width=options.shingle_words), schema
    )
    signature_aggs = [
        first(name).alias(name) for name in ("shingles", "tokens", "sketch", "bits")
    ]
    distinct = signatures.groupBy(TEXT_KEY).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *signature_aggs
    )
    node = struct(isnull("doc_id").alias("lacks_id"), "doc_id", TEXT_KEY)
    return saved(distinct.withColumn("node", node).drop("doc_id", TEXT_KEY))


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Extend each member's `path` with its token for each hash function sampled for that path."""
    whole, fraction = divmod(1 / threshold, 1)
    num_branches = int(whole) + (pmod("path", lit(2**20)) < fraction * 2**20).cast(
        "int"
    )
    token = get("tokens", pmod(F.hash("path", "branch"), lit(_NUM_MINHASHES)))
    branched = members.withColumn("branch", explode(sequence(lit(1), num_branches)))
    return branched.select(
        xxhash64("path", "branch", token).alias("path"),
        "node",
        "tokens",
        "sketch",
        "bits",
    )


def _mean_similarity() -> Column:
    """Aggregate per-bit means into a mean similarity estimate, using P(bits match) = (1 + similarity) / 2."""
    squared_bias_sql = " + ".join(
        f"pow(2 * sum(getbit(bits, {bit})) / count(*) - 1, 2)"
        for bit in range(_DENSITY_BITS)
    )
    return expr(squared_bias_sql) / _DENSITY_BITS


def _expand_paths(
    nodes: DataFrame, runs: range, options: JoinOptions
) -> Iterator[Checkpoint]:
    """Yield the members of non-singleton buckets at each depth, with the bucket's `kind`: small, dense or open."""
    roots = array(*[xxhash64(lit(options.seed), lit(run)) for run in runs])
    members = nodes.withColumn("path", explode(roots))
    kind = (
        when(F.count("*") <= options.bucket_limit, "small")
        .when(_mean_similarity() >= _DENSE_SHARE * options.threshold, "dense")
        .otherwise("open")
    )
    is_open = col("kind") == "open"
    while True:
        members = _split_buckets(members, options.threshold)
        bucket_stats = members.groupBy("path").agg(
            F.count("*").alias("size"), kind.alias("kind")
        )
        with saved(bucket_stats.filter("size > 1").drop("size")) as buckets:
            with_kind = look_up(
                members, buckets.rows, ["path"], ["node"], table_bytes=buckets.size
            )
            level = saved(
                with_kind.withColumn("tokens", when(is_open, col("tokens"))),
                open=count_if(is_open),
            )
        yield level
        if not level.measures["open"]:
            return
        members = level.rows.filter(is_open)


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    min_matches = (
        _NUM_MINHASHES * threshold
        - _SKETCH_MARGIN * (_NUM_MINHASHES * threshold * (1 - threshold)) ** 0.5
    )

    def build_spanning_forest(bucket: pa.RecordBatch) -> pa.RecordBatch:
        sketches = flatten_bytes(bucket["sketch"])[0].reshape(-1, _NUM_MINHASHES)
        roots = local_component_roots(
            (sketches[:, None] == sketches).sum(axis=2, dtype=np.uint8) >= min_matches
        )
        return pa.record_batch(
            [bucket["node"], bucket["node"].take(roots)], ["node", "other"]
        )

    for forests in batched(
        map(build_spanning_forest, iter_groups(batches, "path")), 500
    ):
        yield pa.concat_batches(forests)


def _find_candidate_groups(nodes: DataFrame, options: JoinOptions) -> Checkpoint:
    """Return each `node` that Chosen Path connects to another, with the `root` of its candidate group."""
    with ExitStack() as stack:
        levels, miss_probability = [], 1.0
        for first_run in count(0, _RUNS_PER_BATCH):
            checkpoints = _expand_paths(
                nodes, range(first_run, first_run + _RUNS_PER_BATCH), options
            )
            batch_levels = [stack.enter_context(level).rows for level in checkpoints]
            levels += batch_levels
            miss_probability *= (
                1 - options.recall_of_run(len(batch_levels))
            ) ** _RUNS_PER_BATCH
            if (1 - miss_probability) * _SKETCH_RECALL >= options.recall:
                break
        members = union_all(levels)
        dense_members = members.filter("kind = 'dense'").select("path", "node")
        bucket_roots = dense_members.groupBy("path").agg(F.min("node").alias("other"))
        star_edges = join_groups(
            dense_members, bucket_roots, ["path"], ["node"]
        ).select("node", "other")
        small_members = members.filter("kind = 'small'").select(
            "path", "node", "sketch"
        )
        sorted_members = small_members.repartition("path").sortWithinPartitions(
            "path", "node"
        )
        forest_edges = sorted_members.mapInArrow(
            partial(_compare_sketches, threshold=options.threshold), star_edges.schema
        )
        return connected_components(
            stack.enter_context(saved(forest_edges.union(star_edges).distinct())).rows
        )


def _exact_adjacency_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, options: JoinOptions
) -> np.ndarray:
    """Build a symmetric adjacency matrix from the exact similarity of the texts at indices `left` and `right`."""
    shingles, offsets = _hash_shingles(texts, options.shingle_words)
    cells = np.sort(
        np.unique(shingles, return_inverse=True)[1] * len(texts)
        + parent_indices(offsets)
    )
    shingle_idx, text_idx = np.divmod(cells[is_run_start(cells)], len(texts))
    sizes = np.bincount(text_idx, minlength=len(texts))
    is_shared = np.bincount(shingle_idx)[shingle_idx] > 1
    column_idx = np.cumsum(is_run_start(shingle_idx[is_shared])) - 1
    text_idx = text_idx[is_shared]
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, column_idx.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(column_idx, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(texts), column_idx[chunk][-1] - start + 1), np.float32
        )
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    adjacency = np.zeros((len(texts), len(texts)), bool)
    adjacency[np.ix_(left, right)] = (
        intersection / (sizes[left, None] + sizes[right] - intersection)
        >= options.threshold
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], options: JoinOptions
) -> Iterator[pa.RecordBatch]:
    def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right = (
            np.flatnonzero(tile[side].to_numpy(False))
            for side in ("is_left", "is_right")
        )
        adjacency = _exact_adjacency_matrix(tile["text"], left, right, options)
        nodes = tile["node"]
        link_counts = adjacency @ tile["copies"].to_numpy()
        return pa.record_batch(
            {
                "node": nodes,
                "other": nodes.take(local_component_roots(adjacency)),
                "links": link_counts,
            }
        )

    for results in batched(map(compare_tile, iter_groups(batches, "tile")), 100):
        yield pa.concat_batches(results)


def _block_counts(members: DataFrame) -> Checkpoint:
    """Compute the number of `blocks` each candidate group needs for a tile to fit in one task."""
    blocks = ceil(F.sum("block_share")).alias("blocks")
    return saved(members.groupBy("root").agg(blocks), most=F.max("blocks"))


def _in_tiles(
    members: DataFrame, sizes: Checkpoint, texts: DataFrame, options: JoinOptions
) -> Checkpoint:
    """Return, per tile, each `node` with its linked document count (`links`) and a node in its class (`other`)."""
    joined = look_up(
        members, sizes.rows, ["root"], [TEXT_KEY], table_bytes=sizes.size
    ).join(texts, TEXT_KEY)
    block = pmod(xxhash64(TEXT_KEY), "blocks")
    other_block = col("facing")
    tiles = joined.withColumn(
        "facing", explode(sequence(lit(0), col("blocks") - 1))
    ).select(
        xxhash64("root", least(block, other_block), greatest(block, other_block)).alias(
            "tile"
        ),
        (block <= other_block).alias("is_left"),
        (block >= other_block).alias("is_right"),
        "node",
        "copies",
        "text",
    )
    schema = tiles.selectExpr("node", "node AS other", "copies AS links").schema
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return saved(
        sorted_tiles.mapInArrow(
            partial(_compare_tiles, options=options), schema
        ).filter("links > 0")
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        shingles, offsets = _hash_shingles(chunk["text"], width)
        exploded = pa.table(chunk.drop_columns("text").take(parent_indices(offsets)))
        exploded = exploded.append_column("shingle", [shingles.view(np.int64)])
        yield from exploded.group_by(
            exploded.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _with_shingle_profiles(
    members: DataFrame, large_group_texts: DataFrame, options: JoinOptions
) -> Checkpoint:
    """Add a `profile` key shared only by equivalent texts in large groups, and whether they are linked (`mutual`)."""
    text_hash = xxhash64(TEXT_KEY)
    shingles = large_group_texts.select(
        xxhash64("root").alias("family"), text_hash.alias("holder"), "text"
    ).mapInArrow(
        partial(_explode_shingles, width=options.shingle_words),
        "family long, holder long, shingle long",
    )
    shingle_stats = shingles.groupBy("family", "shingle").agg(
        F.min("holder").alias("holder"), (F.count("*") == 1).alias("is_own")
    )
    # Include shingles unique to a text twice so that they cancel out of its XOR checksum.
    checksum_input = shingles.withColumn("is_own", lit(False)).unionByName(
        shingle_stats.filter("is_own")
    )
    num_shingles = count_if(~col("is_own"))
    num_unique = count_if("is_own")
    profiles = checksum_input.groupBy("family", "holder").agg(
        concat_ws(":", "family", num_shingles, bit_xor("shingle"))
        .cast("binary")
        .alias("profile"),
        (
            (num_shingles - num_unique) / (num_shingles + num_unique)
            >= options.threshold
        ).alias("mutual"),
    )
    profiled = members.withColumn("holder", text_hash).join(profiles, "holder", "left")
    return saved(
        profiled.select(
            *members.columns, coalesce("profile", TEXT_KEY).alias("profile"), "mutual"
        )
    )


def _compare_representatives(
    profiled: DataFrame, texts: DataFrame, options: JoinOptions
) -> Checkpoint:
    """Run `_in_tiles` on one representative per profile and propagate its result to all texts with that profile."""
    representative = F.min(struct("node", TEXT_KEY, "root", "block_share")).alias(
        "first"
    )
    by_profile = profiled.groupBy("profile").agg(
        representative, F.sum("copies").alias("copies")
    )
    with (
        saved(by_profile.select("profile", "first.*", "copies")) as representatives,
        _block_counts(representatives.rows) as sizes,
        _in_tiles(representatives.rows, sizes, texts, options) as tile_results,
    ):
        external_links = representatives.rows.join(
            tile_results.rows.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        profile_stats = external_links.selectExpr(
            "profile",
            "node AS other",
            "copies AS twins",
            "coalesce(links, 0) AS outward",
        )
        links = expr("outward + if(mutual, twins - copies, 0) AS links")
        propagated = look_up(profiled, profile_stats, ["profile"], [TEXT_KEY]).select(
            "node", "other", links
        )
        return saved(
            propagated.filter("links > 0").union(
                tile_results.rows.selectExpr("node", "other", "0L")
            )
        )


def _verify_candidates(
    docs: DataFrame, nodes: DataFrame, groups: Checkpoint, options: JoinOptions
) -> Checkpoint:
    """Verify candidates exactly, returning spanning edges (`node`, `other`) and partial link counts (`links`)."""
    block_share = greatest(
        lit(1 / options.bucket_limit), col("shingles") / _SHINGLES_PER_BLOCK
    ).alias("block_share")
    candidates = nodes.join(broadcast_if_small(groups.rows, groups.size), "node")
    with (
        saved(
            candidates.select(
                col("node")[TEXT_KEY].alias(TEXT_KEY),
                "node",
                "root",
                "copies",
                block_share,
            )
        ) as members,
        _block_counts(members.rows) as sizes,
    ):
        keys = broadcast_if_small(members.rows.select(TEXT_KEY), members.size)
        texts = (
            docs.select(text_key(), "text")
            .join(keys, TEXT_KEY, "left_semi")
            .dropDuplicates([TEXT_KEY])
        )
        if (sizes.measures["most"] or 0) <= _LARGE_GROUP_BLOCK_THRESHOLD:
            return _in_tiles(members.rows, sizes, texts, options)
        large_groups = sizes.rows.filter(col("blocks") > _LARGE_GROUP_BLOCK_THRESHOLD)
        large_group_texts = join_groups(
            members.rows, large_groups, ["root"], [TEXT_KEY], "left_semi"
        ).join(texts, TEXT_KEY)
        with _with_shingle_profiles(
            members.rows, large_group_texts, options
        ) as profiled:
            return _compare_representatives(profiled.rows, texts, options)


def _compute_similarity_classes(docs: DataFrame, options: JoinOptions) -> Checkpoint:
    """Return the key, class `root` node and number of `links` for each text with an exact or near duplicate."""
    with (
        _build_nodes(docs, options) as nodes,
        _find_candidate_groups(nodes.rows, options) as groups,
        _verify_candidates(docs, nodes.rows, groups, options) as verified,
        connected_components(verified.rows) as classes,
    ):
        partial_results = union_all(
            [
                nodes.rows.filter("copies > 1").selectExpr(
                    "node", "node AS root", "copies - 1 AS links"
                ),
                verified.rows.selectExpr("node", "node AS root", "links"),
                classes.rows.selectExpr("node", "root", "0L AS links"),
            ]
        )
        by_text = partial_results.groupBy(col("node")[TEXT_KEY].alias(TEXT_KEY))
        return saved(
            by_text.agg(F.min("root").alias("root"), F.sum("links").alias("links"))
        )


def assign_similarity_classes(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Add `n_links` (number of other rows with similar text) and `class_id` (minimum ID in the connected component).

    There are no false positives, and exact duplicates are always linked. All rows are returned, and empty input gives
    empty output. Texts that are null or contain no words have no links. Texts are never truncated. Repeated rows count
    as exact duplicates, and rows that share an ID are each classified by their own text. `class_id` is null only if
    every ID in the class is null. Existing `n_links` and `class_id` columns are overwritten; all others are preserved.
    """
    class_info = col("__class")
    class_id = coalesce(class_info["root"]["doc_id"], "doc_id")
    links = coalesce(class_info["links"], lit(0))
    classified = join_as_struct(
        docs, _compute_similarity_classes(docs, options), "__class"
    )
    return classified.withColumns({"class_id": class_id, "n_links": links}).drop(
        "__class"
    )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep one row per class from `assign_similarity_classes`, with its columns unchanged.

    The row with the minimum ID is kept, with ties broken by text hash. If several rows have the same ID and hash,
    an arbitrary one is kept.
    """
    classified = join_as_struct(
        docs, _compute_similarity_classes(docs, options), "__class"
    )
    root = col("__class")["root"]
    root_rows = classified.filter(
        root["doc_id"].eqNullSafe(col("doc_id")) & (root[TEXT_KEY] == text_key())
    )
    singletons = classified.filter(root.isNull())
    representatives = root_rows.dropDuplicates(["__class"])
    return singletons.unionByName(representatives).select(*columns(docs.columns))
