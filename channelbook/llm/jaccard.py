"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with the same shingle set are deduplicated into one node, so exact duplicates add no further cost.
2. Each node gets blocking keys and shares at least one with every similar node. Most nodes share none and are pruned.
3. The rest are bucketed so that similar nodes stay together, then assigned to signature trees of bounded size. A large
   bucket of near-duplicates spans many trees, and its core (see `cores`) gets separate trees.
4. Each tree is traversed against itself and against each tree with which it shares a key, except within a core. A
   traversal emits each node's link count and a spanning forest of the links, never the pairs themselves.
5. The forests are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm import ragged
from channelbook.llm.components import connected_components
from channelbook.llm.cores import find_cores
from channelbook.llm.frames import (
    ROW,
    join_by_size,
    combine_key_counts,
    fingerprint,
    null_safe_key,
    map_texts,
    pack_rows,
    unpack_rows,
    filter_duplicate_keys,
)
from channelbook.llm.shingles import (
    COMMON_TABLE_BITS,
    blocking_keys,
    shingle_sets,
    shingles_column,
)
from channelbook.llm.signature_trees import similar_pairs
from channelbook.operators.joins import salted_join
from channelbook.session import configured, create_local_df, materialize

# Fixed overhead, in shingles, added to each set's size. It also bounds the number of small sets in a tree.
_SET_OVERHEAD = 256
# For a bucket with fewer trees, pairwise comparison is faster than finding its core.
_LEAST_CROWD_TREES = 4
_NO_CORE = -1
_STEERING_SAMPLE_ROWS = 2000
# Each step is materialized before the next begins, so shuffle file cleanup need not wait for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
_DESCRIPTION = "struct<digest:binary, size:long, keys:array<long>, votes:array<byte>>"


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
    tree_shingles: int = 1 << 18,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if the similarity of their sets (see `shingles.shingle_sets`) is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` counts the other rows linked to the
    document. Exact duplicates and the core of a near-duplicate bucket take linear time. Only texts outside the core are
    compared with the whole bucket, in tasks that each hold two trees of about ``tree_shingles`` shingles.

    - A text that is null or has no words has no shingles and no links. Long texts are not truncated.
    - The threshold is inclusive. Duplicate rows are all returned and are linked to each other.
    - A row with a null id is linked like any other, but cannot supply the component id.
    - Other columns are ignored. Empty input produces empty output.
    """
    with configured(docs.sparkSession, _RELEASE_SHUFFLES):
        joined = _similarity_join(
            _fingerprint_texts(docs, id_column, text),
            shingle_words,
            threshold,
            tree_shingles,
            count_links=True,
        )
    return joined.drop("text_id", "root")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
    tree_shingles: int = 1 << 18,
) -> DataFrame:
    """Keep the full row with the minimum id in each `jaccard_join` component. If several rows tie, keep one of them.

    Rows without words have no links, so they are all kept.
    """
    with configured(docs.sparkSession, _RELEASE_SHUFFLES):
        joined = _similarity_join(
            _fingerprint_texts(docs, id_column, text),
            shingle_words,
            threshold,
            tree_shingles,
            count_links=False,
        )
    linked = materialize(
        joined.filter(F.col("root").isNotNull())
        .groupBy(_row_key(F.col("doc_id"), F.col("text_id")).alias("identity"), "root")
        .agg(
            F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("leads"),
            F.count("*").alias("rows"),
        )
    )
    representatives = (
        linked.filter("leads").groupBy("root").agg(F.min("identity").alias("identity"))
    )
    keep_counts = linked.join(
        representatives.select("identity", F.lit(True).alias("stays")),
        "identity",
        "left",
    )
    keep_count = F.when(F.col("stays"), F.col("rows")).otherwise(0)
    keep_counts = materialize(keep_counts.select("identity", keep_count.alias("stays")))

    packed = pack_rows(
        docs, identity=_row_key(to_column(id_column), fingerprint(to_column(text)))
    )
    annotated = join_by_size(packed, keep_counts, "identity", "left")
    deduplicated = annotated.filter(F.coalesce("stays", F.lit(1)) == 1).select(ROW)
    if not keep_counts.filter(F.col("stays") > 1).isEmpty():
        duplicate_groups = annotated.filter(F.col("stays") > 1).groupBy("identity")
        deduplicated = deduplicated.union(
            duplicate_groups.agg(
                F.min_by(ROW, F.col(ROW).cast("string")).alias(ROW)
            ).select(ROW)
        )
    return unpack_rows(deduplicated, {})


def _row_key(doc_id: Column, text_id: Column) -> Column:
    return F.concat(text_id, null_safe_key(doc_id).cast("binary"))


def _fingerprint_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    texts = docs.select(
        to_column(id_column).alias("doc_id"), to_column(text).alias("text")
    )
    return texts.withColumn("text_id", fingerprint(F.col("text")))


def _similarity_join(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: float,
    tree_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Compute the `jaccard_join` rows, plus ``text_id`` and, for linked rows, the component's ``root`` node."""
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)

    signatures = materialize(_compute_signatures(texts, shingle_words, threshold))
    nodes = materialize(
        signatures.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("serial").alias("node"),
            F.min("text_id").alias("text_id"),
            F.min("doc_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
    )
    duplicate_sets = nodes.filter(F.col("copies") > 1).select("digest", "node")
    members = join_by_size(signatures, duplicate_sets, "digest", "left").withColumn(
        "node", F.coalesce("node", "serial")
    )
    keys = members.select(
        "node",
        "serial",
        "size",
        F.inline(F.arrays_zip(F.col("keys").alias("key"), "votes")),
    )
    # One row represents each node. Its duplicates matter only where their count shows a second node with the key.
    keys = keys.filter((F.col("serial") == F.col("node")) | (F.col("votes") > 1)).drop(
        "serial"
    )
    shared_keys = materialize(filter_duplicate_keys(keys))

    def with_texts(selected_nodes: DataFrame) -> DataFrame:
        node_lookup = selected_nodes.join(
            nodes.select("node", "text_id", "copies"), "node"
        )
        return join_by_size(texts.drop("doc_id"), node_lookup, "text_id").drop(
            "text_id"
        )

    assignments = _assign_trees(
        _assign_buckets(shared_keys).withColumn("core", F.lit(_NO_CORE).cast("long")),
        tree_shingles,
    )
    large_buckets = assignments.filter(F.col("n_trees") >= _LEAST_CROWD_TREES).select(
        "home", "node"
    )
    cores = create_local_df(texts.sparkSession, [], "node long, core long")
    if not large_buckets.isEmpty():
        cores = find_cores(
            materialize(with_texts(large_buckets).distinct()),
            shingle_words,
            threshold,
            all_pairs=count_links,
        )
        rebucketed = (
            assignments.drop("core")
            .join(cores, "node", "left")
            .withColumn("home", F.coalesce("core", "home"))
        )
        assignments = _assign_trees(rebucketed.fillna(_NO_CORE, "core"), tree_shingles)

    tree_pairs = _meetings(
        _candidate_tree_pairs(
            shared_keys.join(assignments.select("node", "core", "tree"), "node"),
            threshold,
        ),
        with_texts(assignments.select("node", "tree")),
    )
    tree_links = tree_pairs.mapInArrow(
        lambda batches: _traverse_batches(batches, shingle_words, threshold),
        "node long, root long, links long",
    )
    components = _classes(
        nodes, materialize(tree_links.union(_core_links(cores, nodes)))
    )
    return join_by_size(
        signatures.select("doc_id", "text_id", "digest", "size"),
        components,
        "digest",
        "left",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
        "text_id",
        "root",
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute the digest and size of each row's shingle set. A set's first row in a chunk also gets blocking keys."""
    is_common_bc = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, shingle_words)
    )

    def compute_chunk_signatures(chunk: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(chunk, shingle_words)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        first_indices = np.sort(
            np.unique(np.array(digests, "S16"), return_index=True)[1]
        )
        keys, row_indices = blocking_keys(
            shingles,
            offsets,
            first_indices[sizes[first_indices] > 0],
            threshold,
            is_common_bc.value,
        )
        key_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        return ragged.struct_array(
            digest=pa.array(digests, pa.binary()),
            size=sizes,
            keys=ragged.list_array(keys, key_offsets),
            votes=ragged.list_array(combine_key_counts(keys), key_offsets),
        )

    signatures = texts.select(
        "doc_id",
        "text_id",
        map_texts(compute_chunk_signatures, _DESCRIPTION, F.col("text")).alias("set"),
    )
    return signatures.select(
        "doc_id", "text_id", "set.*", F.monotonically_increasing_id().alias("serial")
    )


def _find_common_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a fixed-size hash table that flags frequent shingles, estimated from a sample.

    It is only used to avoid those shingles when choosing blocking keys. Its contents never affect the join result.
    """
    sample = texts.select("text").sample(
        min(1.0, _STEERING_SAMPLE_ROWS / max(texts.count(), 1)), seed=0
    )
    hashes = sample.select(
        shingles_column(F.col("text"), shingle_words).alias("set")
    ).select(F.explode("set").alias("hash"))
    slot = F.shiftrightunsigned("hash", 64 - COMMON_TABLE_BITS).alias("slot")
    common_slots = hashes.groupBy(slot).count().filter(F.col("count") >= 3)
    is_common = np.zeros(1 << COMMON_TABLE_BITS, bool)
    is_common[common_slots.select("slot").toArrow()["slot"].to_numpy()] = True
    return is_common


def _assign_buckets(shared_keys: DataFrame) -> DataFrame:
    """Assign each ``node`` a bucket (``home``) so that similar nodes are grouped together.

    Each node first selects its most frequent key. A near-duplicate may lack its group's most frequent key, so its
    bucket is the most frequent key selected by any node that has the key it selected.
    """
    key_counts = shared_keys.groupBy("key").agg(F.count("*").alias("sharers"))
    top_keys = materialize(
        salted_join(shared_keys, key_counts, "key")
        .groupBy("node", "size")
        .agg(F.max(F.struct("sharers", "key")).alias("choice"))
    )
    key_buckets = (
        shared_keys.join(top_keys, "node")
        .groupBy("key")
        .agg(F.max("choice")["key"].alias("home"))
    )
    return salted_join(
        top_keys.select("node", "size", "choice.key"),
        key_buckets,
        "key",
        identity=["node"],
    ).drop("key")


def _assign_trees(bucketed: DataFrame, tree_shingles: int) -> DataFrame:
    """Hash-partition each bucket's nodes into as many trees as their size requires, adding ``tree`` and ``n_trees``."""
    bucketed = materialize(bucketed.select("node", "size", "home", "core"))
    tree_counts = bucketed.groupBy("home").agg(
        F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / tree_shingles).alias("n_trees")
    )
    tree_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "n_trees"))
    return materialize(
        join_by_size(bucketed, tree_counts, "home").withColumn("tree", tree_id)
    )


def _candidate_tree_pairs(keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Return tree pairs that share a key at compatible set sizes, including self-pairs but not pairs within a core."""
    by_tree = keys.groupBy("key", "core", "tree").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    # Pair the cores before their trees, so that pairs within a core are never generated.
    other_cores = by_tree.select("key", F.col("core").alias("other")).distinct()
    left = by_tree.join(other_cores, "key").filter(
        (F.col("core") < F.col("other")) | (F.col("core") == _NO_CORE)
    )
    right = by_tree.withColumnRenamed("core", "other")

    def passes_size_filter(alias: str, other_alias: str) -> Column:
        return (
            F.col(f"{alias}.most") * threshold.denominator
            >= F.col(f"{other_alias}.least") * threshold.numerator
        )

    return (
        left.alias("a")
        .join(right.alias("b"), ["key", "other"])
        .filter(
            (F.col("a.core") < F.col("other")) | (F.col("a.tree") <= F.col("b.tree"))
        )
        .filter(passes_size_filter("a", "b") & passes_size_filter("b", "a"))
        .select(F.col("a.tree").alias("left_tree"), F.col("b.tree").alias("right_tree"))
        .distinct()
    )


def _meetings(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Join each tree pair to its ``left`` and ``right`` leaves. ``right`` is null for a self-pair."""
    trees = materialize(
        leaves.groupBy("tree").agg(F.collect_set(F.struct("node", "copies", "text")))
    )
    # Force a sort-merge join: the trees grow with the corpus and must not be broadcast, whatever their estimated size.
    left_trees, right_trees = (
        trees.toDF(f"{side}_tree", side).hint("merge") for side in ("left", "right")
    )
    joined = pairs.join(left_trees, "left_tree").join(right_trees, "right_tree")
    return joined.select(
        "left",
        F.when(F.col("left_tree") != F.col("right_tree"), F.col("right")).alias(
            "right"
        ),
    )


def _core_links(cores: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the rows that a traversal would emit if every pair within each core matched."""
    members = cores.join(nodes.select("node", "copies"), "node")
    totals = members.groupBy("core").agg(F.sum("copies").alias("rows"))
    return join_by_size(members, totals, "core").select(
        "node", "core", F.col("rows") - F.col("copies")
    )


def _traverse_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _traverse_tree_pair(left.values, right.values, shingle_words, threshold)
            for left, right in zip(batch["left"], batch["right"], strict=True)
        ]
        yield pa.record_batch(list(np.hstack(results)), ["node", "root", "links"])


def _traverse_tree_pair(
    left: pa.Array, right: pa.Array | None, shingle_words: int, threshold: Fraction
) -> np.ndarray:
    """Return the node id, spanning forest root and linked row count of each node with a link in this tree pair."""
    leaves = left if right is None else pa.concat_arrays([left, right])
    nodes = leaves.field("node").to_numpy()
    copies = leaves.field("copies").to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    shingles, offsets = shingle_sets(leaves.field("text"), shingle_words)
    for a, b in similar_pairs(
        shingles, offsets, threshold, None if right is None else len(left)
    ):
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        while (roots_differ := roots[a] != roots[b]).any():
            a = roots[a[roots_differ]]
            b = roots[b[roots_differ]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.stack([nodes, min_nodes[roots], link_counts])[:, link_counts > 0]


def _classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``root``, ``component_id`` and ``n_links`` by ``digest``, for the sets that have duplicates or links."""
    linked = materialize(
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .select(
            "digest", "least_id", "n_links", F.coalesce("root", "node").alias("root")
        )
    )
    component_ids = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return salted_join(linked, component_ids, "root", identity=["digest"]).drop(
        "least_id"
    )
