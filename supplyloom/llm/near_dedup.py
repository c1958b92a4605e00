"""Near-duplicate detection with an LSH forest of MinHash signatures (after Bawa et al., 2005).

Documents with identical shingle sets are collapsed into one node. Each tree sorts the nodes by its
own slice of the signature, so that similar nodes are adjacent, and nodes that share the first few
values form a region (an LSH bucket). Candidate pairs are generated in two passes and always
verified against the full shingle sets. Verified pairs are the edges of a similarity graph.

1. Large regions are split at increasing depth until their leaves are small. A node's candidates are
   its predecessor in sort order and the centre of its leaf; only the few with the longest common
   prefixes over all trees are verified. This connects most of a duplicate cluster in linear time.
2. The second pass recovers the pairs skipped by that limit: in every region that still has multiple
   components, each node outside the largest one is screened against the other components' nodes, in
   tiles of bounded size. Boilerplate or templated text fills regions with unconnected nodes, which
   would make this quadratic, so ``prefix_filter`` repartitions the nodes of all oversized regions.

The filters have no false negatives, so an edge is found whenever its endpoints share a region.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    substring,
    when,
    xxhash64,
)

from supplyloom.llm import cluster, components, prefix_filter
from supplyloom.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    Words,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    offsets_to_run_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from supplyloom.llm.cluster import Scratch, source_row_key, text_or_empty
from supplyloom.operators.joins import lookup_join
from supplyloom.runtime import checkpoint

# Number of tree levels below the root of a region.
LEVELS = 8
INITIAL_CANDIDATES = 3
# The centre of a large cluster is a hot key, so its comparisons are salted across this many jobs.
JOBS_PER_HOST = 8
PARITY_BITS = 2048

# Sentinel tree index for the prefix-filter buckets that replace oversized regions.
_NO_TREE = -1
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SKETCH_SCHEMA = """source struct<id long, text_hash long>, n_shingles long, set_digest binary,
    signature binary, parities binary"""
_REQUEST_SCHEMA = "job long, node long, label long, partners array<long>"


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. A pair with similarity s shares no region with probability
    ``(1 - s ** root_depth) ** trees``: by default 3 in a million at 0.8, and far less above it. For
    a lower threshold, lower ``root_depth`` or add trees. The other settings only tune performance:
    a region is oversized if its nodes outside the largest component exceed ``crowd_tiles`` tiles.
    """

    shingle_words: int = 5
    percent: int = 80
    trees: int = 32
    root_depth: int = 5
    leaf_size: int = 128
    tile_size: int = 256
    crowd_tiles: int = 1

    @property
    def signature_length(self) -> int:
        """Signature size in bytes: the root prefixes of all trees plus the last tree's levels."""
        return self.trees * self.root_depth + LEVELS

    def shingle_sets(self, texts: Ragged) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words.of(Ragged(_LOWERCASE_TABLE[texts.values], texts.offsets))
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        n_shingles = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        n_words = np.repeat(word_counts, n_shingles)
        sums = np.zeros(len(starts), np.uint64)
        for position, multiplier in enumerate(
            generate_odd_multipliers(self.shingle_words)
        ):
            sums += (
                hashes.take(starts + position, mode="clip")
                * multiplier
                * (position < n_words)
            )
        sorted_rows = map(
            np.sort, Ragged(mix64(sums), lengths_to_offsets(n_shingles)).rows()
        )
        return [row[run_start_mask(row)] for row in sorted_rows]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set, with one byte per hash function."""
        sizes = np.fromiter(map(len, sets), np.int64)
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = generate_odd_multipliers(
            self.signature_length + 1, seed=1000
        ).astype(np.uint32)
        min_hashes = np.zeros((len(sets), self.signature_length), np.uint32)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers[1:]
            ]
        )
        return (min_hashes * multipliers[0] >> 24).astype(np.uint8)

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets meet the Jaccard similarity threshold."""
        overlap = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a packed bitmap per set, marking the hash buckets with an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2017).
    """
    buckets = (np.concatenate(sets) % np.uint64(PARITY_BITS)).view(np.int64)
    bitmaps = np.zeros((len(sets), PARITY_BITS // 8), np.uint8)
    rows = offsets_to_run_indices(lengths_to_offsets([*map(len, sets)]))
    bits = (1 << buckets % 8).astype(np.uint8)
    np.bitwise_xor.at(bitmaps.ravel(), rows * bitmaps.shape[1] + buckets // 8, bits)
    return bitmaps


def find_near_duplicates(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a
    shingle counts as one shingle. A null text or one without words has none and matches nothing.
    ``component_id`` is the smallest id in the connected component, and null only if all its ids are
    null; ``kept`` is true when it equals the row's own id. Rows with the same id are separate
    documents, and duplicate rows get the same result. Other columns are dropped.
    """
    return _find(docs, config, id_col, text_col).select(
        col("source.id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns.

    Repeated copies of a kept row are retained.
    """
    duplicate_keys = (
        _find(docs, config, id_col, text_col).filter(~col("kept")).select("source")
    )
    key_col = cluster.unique_column_name(docs, "dropped")
    keyed_docs = docs.withColumn(key_col, source_row_key(id_col, text_col))
    return cluster.join_with_keys(
        keyed_docs, duplicate_keys.toDF(key_col), key_col, "anti"
    ).drop(key_col)


def _find(
    docs: DataFrame, config: LSHForestConfig, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(source_row_key(id_col, text_col), text_or_empty(text_col)).toDF(
        "source", "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.table(_compute_sketches(texts, config))
        nodes = scratch.table(
            sketches.groupBy("set_digest", "n_shingles", "signature", "parities")
            .agg(
                F.min("source").alias("source"),
                F.min("source.id").alias("least_id"),
                count("*").alias("size"),
            )
            .withColumn("node", monotonically_increasing_id())
        )

        def join_texts(df: DataFrame) -> DataFrame:
            df = scratch.table(df)
            source_keys = scratch.table(
                nodes.select("node", "source").join(df, "node", "left_semi")
            )
            node_texts = cluster.join_with_keys(texts, source_keys, "source")
            return node_texts.drop("source").dropDuplicates(["node"]).join(df, "node")

        def merge_components(requests: DataFrame) -> DataFrame:
            return components.find_component_roots(
                _verify_candidate_pairs(join_texts(requests), config), scratch
            )

        members = scratch.table(_find_region_members(nodes, config))
        singletons = nodes.drop("source").withColumn("label", col("node"))
        labelled = scratch.table(
            components.relabel(
                singletons, merge_components(_build_initial_requests(members, config))
            )
        )
        unresolved = _find_multi_component_regions(
            members, labelled, join_texts, config, scratch
        )
        remaining_roots = merge_components(
            _build_remaining_requests(unresolved, labelled, config)
        )
        final_labels = scratch.table(
            components.relabel(labelled.drop("signature", "parities"), remaining_roots)
        )

        min_ids = final_labels.groupBy("label").agg(F.min("least_id").alias("name"))
        assignments = scratch.table(
            lookup_join(final_labels, min_ids, ["label"]).select(
                "set_digest", "size", "name"
            )
        )
        joined = cluster.salted_join(sketches, assignments, "set_digest", "source")
        component_id = when(col("n_shingles") > 0, col("name")).otherwise(
            col("source.id")
        )
        is_kept = col("source.id").eqNullSafe(component_id)
        return checkpoint(
            joined.select(
                "source",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = config.shingle_sets(Ragged.of_texts(batch["text"]))
        yield pa.record_batch(
            {
                "source": batch["source"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": [row.tobytes() for row in config.signatures(sets)],
                "parities": [row.tobytes() for row in parities(sets)],
            }
        )

    return cluster.map_batches(texts, sketch_batch, _SKETCH_SCHEMA, SLICE_BYTES)


def _find_region_members(nodes: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return nodes that may share a region, each with two candidates and their common prefix lengths.

    All trees are sorted in one range shuffle, which spreads a large region over many tasks.
    """
    start = col("tree") * config.root_depth + 1
    paths = (
        nodes.filter("n_shingles > 0")
        .withColumn("tree", explode(sequence(lit(0), lit(config.trees - 1))))
        .select(
            xxhash64("tree", substring("signature", start, config.root_depth)).alias(
                "region"
            ),
            substring("signature", start + config.root_depth, LEVELS).alias("path"),
            "node",
            "tree",
        )
    )
    sort_cols = ["region", "path", "node"]
    sorted_paths = paths.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    schema = "region long, node long, tree int, tries array<struct<partner long, depth long>>"
    return cluster.map_batches(
        sorted_paths, lambda batch: _find_neighbours(batch, config), schema
    )


def _find_neighbours(
    batch: pa.RecordBatch, config: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    continues_region = ~run_start_mask(batch["region"].to_numpy())
    shares_region = continues_region | np.roll(continues_region, -1)
    # The first and last regions may continue in an adjacent batch.
    shares_region[[0, -1]] = True
    batch = batch.filter(shares_region)
    region = batch["region"].to_numpy()
    node = batch["node"].to_numpy()
    path = Ragged.of_texts(batch["path"]).values.reshape(-1, LEVELS)
    row = np.arange(len(node))

    def common_prefix_length(other: np.ndarray) -> np.ndarray:
        shared_levels = np.logical_and.accumulate(path == path[other], axis=1).sum(
            axis=1
        )
        return np.where(
            (region == region[other]) & (other != row),
            config.root_depth + shared_levels,
            0,
        )

    previous = np.maximum(row - 1, 0)
    prefix_lengths = common_prefix_length(previous)
    leaf_depth = np.full(len(row), config.root_depth)
    for level in range(config.root_depth, config.root_depth + LEVELS):
        branch_id = np.cumsum(prefix_lengths < level)
        leaf_depth += np.bincount(branch_id)[branch_id] > config.leaf_size
    leaf_id = np.cumsum(prefix_lengths < leaf_depth) - 1
    # The centre of a leaf is the first node with the leaf's most frequent path.
    path_id = np.cumsum(prefix_lengths < config.root_depth + LEVELS)
    sort_order = np.lexsort((-prefix_lengths, -np.bincount(path_id)[path_id], leaf_id))
    centre = sort_order[run_start_mask(leaf_id)][leaf_id]

    partners = np.stack([node[previous], node[centre]], axis=1)
    depths = np.stack(
        [prefix_lengths, common_prefix_length(centre) * (centre != previous)], axis=1
    )
    candidates = pa.StructArray.from_arrays(
        [partners.ravel(), depths.ravel()], ["partner", "depth"]
    )
    candidate_lists = pa.ListArray.from_arrays(
        np.arange(0, len(candidates) + 1, 2, dtype=np.int32), candidates
    )
    yield batch.drop_columns("path").append_column("tries", candidate_lists)


def _build_initial_requests(members: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Build requests to compare each node with its top candidates, skipping chance collisions."""
    candidates = (
        members.select("node", inline("tries")).filter("depth > 0").repartition("node")
    )
    scored = candidates.groupBy("node", "partner").agg(F.sum("depth").alias("depth"))
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("depth"), "partner")
    )
    ranked = scored.filter(col("depth") > config.root_depth + 1).withColumn(
        "place", rank
    )
    pairs = ranked.filter(col("place") <= INITIAL_CANDIDATES).selectExpr(
        "least(node, partner) AS host", "greatest(node, partner) AS visitor"
    )
    job = xxhash64("host", pmod(xxhash64("visitor"), lit(JOBS_PER_HOST))).alias("job")
    endpoints = pairs.select(
        job, "host", explode(array("host", "visitor")).alias("node")
    )
    partners_expr = "if(node = host, null, array(host)) AS partners"
    return endpoints.distinct().selectExpr(
        "job", "node", "node AS label", partners_expr
    )


def _find_multi_component_regions(
    members: DataFrame,
    labelled: DataFrame,
    join_texts: Callable[[DataFrame], DataFrame],
    config: LSHForestConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the members of regions whose components may still merge, with their tile grids.

    Longer documents get a higher weight so that tiles fit in memory.
    """
    weight = (1 + col("n_shingles") / 2000) / config.tile_size
    weights = labelled.select("node", "label", weight.alias("weight"))
    members = members.drop("tries").join(weights, "node")
    unresolved = scratch.table(
        members.join(scratch.table(_compute_tile_grids(members)), "region")
    )
    is_oversized = col("rows") > config.crowd_tiles
    if unresolved.filter(is_oversized).isEmpty():
        return unresolved
    nodes = unresolved.filter(is_oversized).select("node", "label").distinct()
    shingled_nodes = scratch.table(_compute_shingle_sets(join_texts(nodes), config))
    buckets = prefix_filter.buckets(shingled_nodes, config.percent, scratch).join(
        weights, "node"
    )
    bucket_members = scratch.table(buckets.withColumnRenamed("bucket", "region"))
    bucket_members = lookup_join(
        bucket_members, _compute_tile_grids(bucket_members), ["region"], "inner"
    )
    # The buckets cover all pairs of these nodes, so regions with no other nodes can be skipped too.
    uncovered_regions = (
        unresolved.filter(~is_oversized)
        .join(shingled_nodes, "node", "anti")
        .select("region")
        .distinct()
    )
    remaining_members = lookup_join(
        unresolved.filter(~is_oversized), uncovered_regions, ["region"], "semi"
    )
    return remaining_members.unionByName(
        bucket_members.withColumn("tree", lit(_NO_TREE))
    )


def _compute_tile_grids(members: DataFrame) -> DataFrame:
    """Return the largest component and tile grid dimensions of each multi-component region."""
    component_weights = members.groupBy("region", "label").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("region").agg(
        max_by("label", "weight").alias("largest"),
        ceil(F.sum("weight") - F.max("weight")).alias("rows"),
        ceil(F.sum("weight")).alias("columns"),
    )
    return grids.filter("rows > 0")


def _compute_shingle_sets(nodes: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Map rows of ``node``, ``label`` and ``text`` to ``node``, ``label`` and ``shingles``."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = config.shingle_sets(Ragged.of_texts(batch["text"]))
        shingles = Ragged(
            np.concatenate(sets).view(np.int64), lengths_to_offsets([*map(len, sets)])
        )
        yield batch.select(["node", "label"]).append_column(
            "shingles", shingles.to_lists()
        )

    schema = "node long, label long, shingles array<long>"
    return cluster.map_batches(nodes, shingle_batch, schema, SLICE_BYTES)


def _build_remaining_requests(
    unresolved: DataFrame, labelled: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Build comparison requests for candidate pairs that share a region but not yet a component.

    A region's nodes are hash-partitioned into columns, and those outside its largest component also
    into rows. Each tile compares one row with one column.
    """
    placements_expr = """concat(
        transform(sequence(0, rows - 1), i -> struct(
            xxhash64(region, i, pmod(xxhash64(node), columns)) AS job, false AS visits)),
        if(label = largest, array(), transform(sequence(0, columns - 1), j -> struct(
            xxhash64(region, pmod(xxhash64(node), rows), j) AS job, true AS visits))))"""
    sketches = labelled.select("node", "n_shingles", "signature", "parities")
    tiles = unresolved.join(sketches, "node").selectExpr(
        f"inline({placements_expr})",
        "label = largest AS in_largest",
        f"if(tree = {_NO_TREE}, null, signature) AS signature",
        *("tree", "node", "label", "n_shingles", "parities"),
    )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_job(batches):
            yield _filter_candidate_pairs(batch, config)

    # Range partitioning balances rows across tasks, even though tiles hold from two to hundreds.
    return (
        tiles.repartitionByRange("job")
        .sortWithinPartitions("job")
        .mapInArrow(filter_partition, _REQUEST_SCHEMA)
    )


def _rebatch_by_job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by job so that no job spans multiple batches."""
    pending = []
    for batch in batches:
        last_job_start = np.flatnonzero(run_start_mask(batch["job"].to_numpy()))[-1]
        if last_job_start:
            yield pa.concat_batches([*pending, batch[:last_job_start]])
            pending = []
        pending.append(batch[last_job_start:])
    if pending:
        yield pa.concat_batches(pending)


def _filter_candidate_pairs(
    tiles: pa.RecordBatch, config: LSHForestConfig
) -> pa.RecordBatch:
    """Keep pairs that pass the size and parity filters, each only in the first tree they share."""
    columns = "job", "visits", "in_largest", "tree", "node", "label", "n_shingles"
    job, is_probe, in_largest, tree, node, label, size = (
        np.array(tiles[name]) for name in columns
    )
    bitmaps = (
        Ragged.of_texts(tiles["parities"]).values.reshape(len(job), -1).view(np.uint64)
    )
    signature = np.zeros((len(job), config.signature_length), np.uint8)
    signature_bytes = Ragged.of_texts(tiles["signature"]).values
    signature[tree != _NO_TREE] = signature_bytes.reshape(-1, config.signature_length)
    request_rows, partners = [], []
    for _, tile in find_runs(job):
        rows = np.arange(tile.start, tile.stop)
        partner_rows = set()
        build_rows = rows[~is_probe[tile]]
        for probe in rows[is_probe[tile]]:
            eligible = build_rows[
                in_largest[build_rows] | (label[build_rows] < label[probe])
            ]
            hamming_distance = np.bitwise_count(bitmaps[eligible] ^ bitmaps[probe]).sum(
                axis=1, dtype=np.int64
            )
            min_difference = np.maximum(
                hamming_distance, np.abs(size[eligible] - size[probe])
            )
            threshold = (100 - config.percent) * (size[eligible] + size[probe])
            candidates = eligible[(100 + config.percent) * min_difference <= threshold]
            if len(candidates) and tree[probe] > 0:
                earlier_trees = slice(tree[probe] * config.root_depth)
                is_equal = (
                    signature[candidates, earlier_trees]
                    == signature[probe, earlier_trees]
                )
                candidates = candidates[
                    ~is_equal.reshape(len(candidates), tree[probe], -1).all(2).any(1)
                ]
            if len(candidates):
                request_rows.append(probe)
                partners.append(node[candidates])
                partner_rows.update(candidates.tolist())
        request_rows += partner_rows
        partners += [None] * len(partner_rows)
    requests = tiles.select(["job", "node", "label"]).take(
        pa.array(request_rows, pa.int64())
    )
    return requests.append_column("partners", pa.array(partners, pa.list_(pa.int64())))


def _verify_candidate_pairs(requests: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Run the requested comparisons on each node's ``text`` and return the matching label pairs.

    Each job works like a hash join: rows without partners are held in memory (the build side) and
    the others are streamed (the probe side), so a text is shuffled once per job, not once per pair.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_job, build_side = None, {}
        for batch in batches:
            text_slices = Ragged.of_texts(batch["text"]).slices()
            sets = (
                shingles
                for texts in text_slices
                for shingles in config.shingle_sets(texts)
            )
            columns = (
                batch[name].to_pylist() for name in ("job", "node", "label", "partners")
            )
            edges = set()
            for job, node, label, partners, shingles in zip(*columns, sets):
                if job != current_job:
                    current_job, build_side = job, {}
                if partners is None:
                    build_side[node] = label, shingles
                for partner_label, partner_shingles in map(
                    build_side.get, partners or ()
                ):
                    if (label, partner_label) not in edges and config.linked(
                        shingles, partner_shingles
                    ):
                        edges.add((label, partner_label))
            src_labels, dst_labels = np.array(list(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"ours": src_labels, "theirs": dst_labels})

    partitioned = requests.repartitionByRange("job")
    build_side_first = partitioned.sortWithinPartitions("job", isnotnull("partners"))
    return build_side_first.mapInArrow(verify_partition, "ours long, theirs long")
