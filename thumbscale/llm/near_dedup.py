"""Cluster near-duplicate documents with MinHash LSH, verifying every edge against the full shingle sets.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no comparisons.
2. Nodes whose signatures match in a band share a bucket. Each is compared only with the bucket's *centre* (its
   minimum node ID), giving a star graph of n - 1 candidate pairs instead of all pairs.
3. This misses members that are similar to each other but not to the centre, so buckets that still span multiple
   connected components get a second pass with new centres. The symmetric difference of two members is derived from
   their differences from the original centre. Shingles that appear in only one component's differences need only be
   counted; the rest are stored in the ``contested`` column.

Every missing edge has an endpoint outside the bucket's largest component. It also has an endpoint with few differing
shingles exclusive to its component. The smaller of these two groups of members is used as the new centres, which
yields few centres for a large cluster of near-duplicates and none for pages that only share boilerplate. The
comparisons are partitioned into tiles of bounded size.

An edge is therefore missed only if the two signatures share no band. With the default settings, the false negative
rate is 3 in a million at a similarity of 0.8, and much lower at higher similarities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from thumbscale.functions.columns import column
from thumbscale.llm import arrays, minhash
from thumbscale.llm.components import connected_components, contract_to_stars
from thumbscale.llm.frames import (
    ROW_KEY,
    select_key_and_text,
    row_key,
    text_or_empty,
    get_unique_column_name,
    left_join_results,
)
from thumbscale.llm.minhash import ShingleSets
from thumbscale.session import materialize_as_parquet

Batches = Iterator[pa.RecordBatch]
Counts = TypeVar("Counts", np.ndarray, Column)

# Fixed cost of each member in a tile, measured in shingles.
_MEMBER_OVERHEAD = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. LSH generates candidates using ``bands`` bands of ``rows`` bins each. The defaults suit a threshold
    of 0.8; lower thresholds need fewer rows. ``tile_shingles`` only controls partitioning and never affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    tile_shingles: int = 500_000

    def slack(self, n_shingles: Counts, n_different: Counts) -> Counts:
        """Return a margin that is non-negative if and only if two sets meet the Jaccard threshold.

        ``n_shingles`` is the sum of the set sizes, and ``n_different`` is the size of their symmetric difference.
        """
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (n_shingles - n_different) * threshold.denominator - (
            n_shingles + n_different
        ) * threshold.numerator


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the minimum ID in the row's connected component, and ``kept`` is true for rows with that ID.
    Null IDs sort last. Rows that share an ID are connected only if their texts are. Output columns overwrite existing
    columns with the same name.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size yields one
    shingle. Null or empty text yields no shingles and matches nothing.
    """
    groups = _find_duplicate_groups(docs, similarity, id_col, text_col)
    results = groups.select(
        ROW_KEY, "n_shingles", col("leader.id").alias("component_id")
    )
    labeled_docs = left_join_results(docs, row_key(id_col, text_col), results)
    return labeled_docs.withColumn(
        "kept", column(id_col).eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the minimum ID, unchanged, from each component found by :func:`find_near_duplicates`.

    Ties are broken by a digest of the text and then by the other columns, so identical rows are also deduplicated.
    """
    key_col = get_unique_column_name(docs, "key")
    row_struct = struct("*")
    groups = _find_duplicate_groups(docs, similarity, id_col, text_col)
    duplicate_keys = groups.filter(col(ROW_KEY) != col("leader")[ROW_KEY]).select(
        col(ROW_KEY).alias(key_col)
    )
    keyed_rows = docs.select(
        row_key(id_col, text_col).alias(key_col), row_struct.alias("row")
    )
    unique_rows = keyed_rows.groupBy(key_col).agg(
        min_by("row", col("row").dropFields(text_col).cast("string")).alias("row")
    )
    return unique_rows.join(
        materialize_as_parquet(duplicate_keys, "near-duplicates"), key_col, "left_anti"
    ).select("row.*")


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct row key with its ``n_shingles`` and the ID and key of its component's ``leader``."""
    key = row_key(id_col, text_col).alias(ROW_KEY)
    doc_id = column(id_col)
    rows = docs.select(
        struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), key).alias("row"),
        text_or_empty(text_col).alias("text"),
    )
    schema = f"row {rows.schema['row'].dataType.simpleString()}, digest binary, n_shingles long, buckets array<long>"
    sketches = materialize_as_parquet(
        rows.mapInArrow(
            partial(_compute_minhash_buckets, similarity=similarity), schema
        ),
        "sketches",
    )

    nodes = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("row").alias("first"), any_value("buckets").alias("buckets"))
    )
    nodes = materialize_as_parquet(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    roots = _find_connected_components(
        nodes, select_key_and_text(docs, id_col, text_col), similarity
    )

    nodes_with_roots = nodes.select("digest", "first", "node").join(
        roots, "node", "left"
    )
    leaders = materialize_as_parquet(
        nodes_with_roots.dropna(subset="root")
        .groupBy("root")
        .agg(F.min("first").alias("least")),
        "leaders",
    )
    leaders_by_digest = nodes_with_roots.withColumn(
        "root", coalesce("root", "node")
    ).join(leaders, "root", "left")
    members = (
        sketches.select("row", "digest", "n_shingles")
        .distinct()
        .join(leaders_by_digest, "digest", "left")
    )
    return members.select(
        f"row.{ROW_KEY}",
        "n_shingles",
        coalesce("least", "first", "row").alias("leader"),
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that has at least one edge."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    centres = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("size")
    )
    # Materialize before joining, here and below, so Spark can split partitions skewed by hot keys.
    centres = materialize_as_parquet(centres.filter(col("size") > 1), "centres")
    candidate_edges = materialize_as_parquet(
        node_buckets.join(centres, "bucket").filter(col("node") != col("centre")),
        "spokes",
    )

    candidate_nodes = candidate_edges.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node").select(
        "node", f"first.{ROW_KEY}"
    )
    texts = materialize_as_parquet(
        texts.join(candidate_keys, ROW_KEY)
        .dropDuplicates([ROW_KEY])
        .select("text", "node"),
        "candidates",
    )

    text_pairs = (
        candidate_edges.select("node", "centre")
        .distinct()
        .join(texts.toDF("other", "centre"), "centre")
        .join(texts, "node")
    )
    schema = "node long, centre long, linked boolean, difference array<long>"
    comparisons = materialize_as_parquet(
        text_pairs.mapInArrow(
            partial(_compare_shingle_sets, similarity=similarity), schema
        ),
        "compared",
    )
    roots = connected_components(comparisons.filter("linked").select("node", "centre"))

    members = candidate_edges.filter(col("size") > 2).join(
        _find_shared_diff_shingles(comparisons, roots), ["node", "centre"]
    )
    tiles = (
        _assign_tiles(_get_unresolved_bucket_members(members, similarity))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    extra_edges = tiles.mapInArrow(
        partial(_find_edges_by_tile, similarity=similarity), "node long, root long"
    )
    # Materialize because two Python operators in one task need two Python workers. Executors keep both alive, and
    # later jobs grow the memory usage of every worker.
    return connected_components(
        roots.union(materialize_as_parquet(extra_edges, "further-links"))
    )


def _find_shared_diff_shingles(comparisons: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the size and ``contested`` shingles of each node's symmetric difference from its centre.

    A shingle is ``contested`` if it also appears in another component's difference from the same centre.
    """
    comparisons_with_roots = comparisons.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    diff_shingles = comparisons_with_roots.select(
        "node", "centre", "root", explode("difference").alias("shingle")
    )
    shingle_flags = diff_shingles.groupBy("centre", "shingle").agg(
        (F.min("root") != F.max("root")).alias("is_contested")
    )
    flagged_diffs = diff_shingles.join(
        materialize_as_parquet(shingle_flags.filter("is_contested"), "contested"),
        ["centre", "shingle"],
        "left",
    )
    shared_shingles = collect_list(when(col("is_contested"), col("shingle"))).alias(
        "contested"
    )
    differences = flagged_diffs.groupBy("node", "centre", "root").agg(
        count("*").alias("n_different"), shared_shingles
    )
    return materialize_as_parquet(differences, "differences")


def _get_unresolved_bucket_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of buckets that may have missing edges, with ``is_centre`` and centre and member block counts."""
    # A pair's slack is at most the sum of its endpoints' slack, counting only component-exclusive shingles as
    # differences. Every missing edge therefore has an endpoint with non-negative slack.
    has_slack = (
        similarity.slack(col("n_shingles"), col("n_different") - size("contested")) >= 0
    )
    member_load = size("contested") + _MEMBER_OVERHEAD
    component_loads = members.groupBy("bucket", "root").agg(
        F.sum(member_load).alias("load"),
        F.sum(member_load * has_slack.cast("int")).alias("with_slack"),
    )
    load_outside_largest = F.sum("load") - F.max("load")
    load_with_slack = F.sum("with_slack")
    bucket_stats = component_loads.groupBy("bucket").agg(
        when(load_outside_largest < load_with_slack, max_by("root", "load")).alias(
            "largest"
        ),
        ceil(F.sum("load") / similarity.tile_shingles).alias("member_blocks"),
        ceil(
            least(load_outside_largest, load_with_slack) / similarity.tile_shingles
        ).alias("centre_blocks"),
    )
    unresolved_members = members.join(
        materialize_as_parquet(
            bucket_stats.filter(col("centre_blocks") > 0), "undecided"
        ),
        "bucket",
    )
    return unresolved_members.withColumn(
        "is_centre", coalesce(col("root") != col("largest"), has_slack)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate rows into tiles, with one tile per (centre block, member block) pair in each bucket."""

    def get_block_id(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def list_block_ids(count_col: str) -> Column:
        return sequence(lit(0).cast("long"), col(count_col) - 1)

    def build_assignment(
        centre_block: Column, member_block: Column, is_centre: bool
    ) -> Column:
        tile_id = xxhash64("bucket", centre_block, member_block)
        return struct(tile_id.alias("tile"), lit(is_centre).alias("is_centre"))

    member_tiles = transform(
        list_block_ids("centre_blocks"),
        lambda block: build_assignment(block, get_block_id("member_blocks"), False),
    )
    centre_tiles = transform(
        list_block_ids("member_blocks"),
        lambda block: build_assignment(get_block_id("centre_blocks"), block, True),
    )
    assignments = when(col("is_centre"), concat(member_tiles, centre_tiles)).otherwise(
        member_tiles
    )
    return members.select(
        inline(assignments), "root", "n_shingles", "n_different", "contested"
    )


def _compute_minhash_buckets(batches: Batches, similarity: SimilarityConfig) -> Batches:
    probe_orders = minhash.generate_probe_orders(similarity.bands * similarity.rows)
    for batch in arrays.split_batches(batches, "text", 4 * arrays.SLICE_BYTES):
        shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
        buckets = minhash.compute_lsh_buckets(
            shingle_sets.signatures(probe_orders), similarity.bands
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "digest": shingle_sets.digests(),
                "n_shingles": shingle_sets.sizes,
                "buckets": arrays.list_array(
                    buckets.ravel(), np.arange(len(batch) + 1) * similarity.bands
                ),
            }
        )


def _compare_shingle_sets(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in arrays.split_batches(batches, "text"):
        node_sets, centre_sets = (
            ShingleSets(batch[name], similarity.shingle_words)
            for name in ("text", "other")
        )
        differences = [
            np.setxor1d(*pair, assume_unique=True).view(np.int64)
            for pair in zip(node_sets, centre_sets, strict=True)
        ]
        is_match = (
            similarity.slack(
                node_sets.sizes + centre_sets.sizes,
                np.array([len(diff) for diff in differences]),
            )
            >= 0
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "centre": batch["centre"],
                "linked": is_match,
                "difference": differences,
            }
        )


def _find_edges_by_tile(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in arrays.align_batches_to_groups(batches, "tile"):
        for tile_slice in arrays.iter_equal_runs(batch["tile"].to_numpy()):
            is_centre = batch["is_centre"][tile_slice].to_numpy(zero_copy_only=False)
            if edges := list(
                _find_tile_edges(
                    batch[tile_slice].filter(is_centre),
                    batch[tile_slice].filter(~is_centre),
                    similarity,
                )
            ):
                yield contract_to_stars(np.array(edges))


def _find_tile_edges(
    centres: pa.RecordBatch, members: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges from each centre's root to other matching roots, using an inverted index on ``contested``."""
    roots, set_sizes, diff_sizes = (
        members[name].to_numpy() for name in ("root", "n_shingles", "n_different")
    )
    shingles = members["contested"].flatten().to_numpy()
    member_idx = np.repeat(
        np.arange(len(members)), members["contested"].value_lengths().to_numpy()
    )
    order = np.argsort(shingles)
    shingles = shingles[order]
    member_idx = member_idx[order]
    for centre in centres.to_pylist():
        centre_shingles = np.array(centre["contested"], np.int64)
        starts = np.searchsorted(shingles, centre_shingles, "left")
        ends = np.searchsorted(shingles, centre_shingles, "right")
        n_shared = np.bincount(
            member_idx[arrays.concat_ranges(starts, ends - starts)],
            minlength=len(members),
        )
        slack = similarity.slack(
            set_sizes + centre["n_shingles"],
            diff_sizes + centre["n_different"] - 2 * n_shared,
        )
        yield from (
            (centre["root"], root)
            for root in set(roots[slack >= 0].tolist()) - {centre["root"]}
        )
