"""Near-duplicate document detection using min-max hash LSH and exact Jaccard verification.

1. Each text is reduced to a digest of its shingle set and the band keys of its min-max signature.
   Identical sets collapse into one node, so exact duplicates add no further work.
2. Nodes that share a band key form an LSH bucket. Each node joins the candidate groups of a few of
   its buckets' representatives, where full shingle sets are compared. This connects nearly all
   duplicates in time linear in the size of their group.
3. Buckets that still span multiple components are resolved exactly. Prefix filtering (Xiao et al.
   2008) prunes most of their nodes, such as those that only share boilerplate, by proving they have
   no edge to another component. The remaining candidates are compared pairwise.

Candidate groups (keyed by ``meeting``) are split into tiles, each bounded in memory and sized close
to one task's share of all comparisons. A tile returns a spanning forest instead of all matching
pairs. As a result, buckets need no size cap and a large bucket never lands in a single task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    row_number,
    size,
    xxhash64,
)

from dockhop.functions.expressions import to_aliased_columns
from dockhop.functions.graph import find_component_roots
from dockhop.llm import batches, shingles
from dockhop.llm.components import connected_components
from dockhop.llm.frames import Lookup, pack_row, unpack_row, with_group_aggregates
from dockhop.runtime import materialize

# Fixed cost added to each set's shingle count when sizing blocks; bounds the sets per tile.
_SET_OVERHEAD = 512
# With smaller blocks, the cost of replicating sets outweighs the gain in parallelism.
_MIN_SETS_PER_BLOCK = 48
_SMALL_BUCKETS_PROBED = 3
_ROW_KEY = ["id_key", "text_key"]
_DIGEST = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles have Jaccard similarity >= ``percent``.

    A pair exactly at the threshold is missed by all bands with probability at most
    ``(1 - (percent / 100) ** rows) ** bands``, which is 3 in 10 million by default.
    ``block_shingles`` bounds the work per task and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    block_shingles: int = 400_000

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows, self.block_shingles) < 1:
            raise ValueError(
                "shingle_words, bands, rows and block_shingles must be positive"
            )
        if self.bands % 2 or not 0 < self.percent <= 100:
            raise ValueError(
                "bands must be even, and percent must lie between 1 and 100"
            )


def _row_key_columns() -> dict[str, Column]:
    """Return non-null hash key columns that distinguish rows by id and text."""
    return {
        "id_key": xxhash64(col("doc_id").cast("long")),
        "text_key": xxhash64("text"),
    }


def _compute_fingerprints(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    field_names = ["n_shingles", *_DIGEST, "bands"]

    @arrow_udf("n_shingles long, digest_high long, digest_low long, bands array<long>")
    def fingerprint_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.iter_bounded_slices(
            text_batches, batches.MAX_SLICE_VALUES // 2
        ):
            sets = shingles.shingle_sets(texts, config.shingle_words)
            sizes = np.array([len(hashes) for hashes in sets])
            keys = shingles.band_keys(
                [hashes for hashes in sets if len(hashes)], config.bands, config.rows
            )
            bands = batches.to_lists(
                keys.ravel(), batches.lengths_to_offsets((sizes > 0) * config.bands)
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            yield pa.StructArray.from_arrays(
                [sizes, digests[::2], digests[1::2], bands], field_names
            )

    keyed = documents.select("doc_id", "text").withColumns(_row_key_columns())
    fingerprinted = keyed.withColumn(
        "print", fingerprint_udf(col("text").cast("string"))
    )
    row_id_expr = "monotonically_increasing_id() AS serial"
    return materialize(
        fingerprinted.selectExpr(
            "bigint(doc_id) AS doc_id", *_ROW_KEY, "print.*", row_id_expr
        )
    )


def _build_nodes(fingerprints: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set."""
    min_row_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, id_key, text_key))"
    aggregates = to_aliased_columns(
        node="min(serial)", copies="count(*)", least=min_row_expr, bands="first(bands)"
    )
    return materialize(
        fingerprints.filter("n_shingles > 0").groupBy(*_DIGEST).agg(*aggregates)
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the ``band`` and ``node`` memberships of LSH buckets with more than one node.

    Each row also has the bucket's size (``members``) and minimum node id (``first``).
    """
    band_keys = nodes.selectExpr("node", "explode(bands) AS band")
    buckets = with_group_aggregates(
        band_keys, "band", members="count(*)", first="min(node)"
    )
    return materialize(buckets.filter("members > 1"))


def _select_bucket_representatives(members: DataFrame) -> DataFrame:
    """Select the representatives (``hosts``) of each node's smallest buckets and its largest one.

    ``company`` is the total size of the node's buckets.
    """
    buckets_by_size = "sort_array(collect_list(struct(members, first)))"
    representatives_expr = (
        f"array_remove(array_distinct({buckets_by_size}.first), node)"
    )
    ranked = members.groupBy("node").agg(
        *to_aliased_columns(firsts=representatives_expr, company="sum(members)")
    )
    selected_expr = (
        f"array_union(slice(firsts, 1, {_SMALL_BUCKETS_PROBED}), slice(firsts, -1, 1))"
    )
    return ranked.selectExpr("node", "company", f"{selected_expr} AS hosts")


def _with_shingle_sets(
    documents: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add ``size`` and ``shingles`` to the candidates, tokenizing only their texts."""

    @arrow_udf("array<long>")
    def shingle_set_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.iter_bounded_slices(text_batches):
            sets = shingles.shingle_sets(texts, config.shingle_words)
            offsets = batches.lengths_to_offsets(
                np.array([len(hashes) for hashes in sets])
            )
            yield batches.to_lists(np.concatenate(sets), offsets)

    texts = (
        documents.select("doc_id", "text")
        .withColumns(_row_key_columns())
        .drop("doc_id")
    )
    candidate_texts = (
        Lookup.of(candidates).joined_to(texts, _ROW_KEY).dropDuplicates(["node"])
    )
    sets = candidate_texts.withColumn(
        "shingles", shingle_set_udf(col("text").cast("string"))
    )
    with_size = sets.withColumn("size", size("shingles").cast("long"))
    return materialize(with_size.drop("text", *_ROW_KEY))


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    values, offsets = batches.from_lists(tile["shingles"].combine_chunks())
    overlaps = shingles.pairwise_intersection_sizes(values.to_numpy(), offsets)
    sizes = np.diff(offsets)
    is_similar = (100 + percent) * overlaps >= percent * (sizes[:, None] + sizes)
    labels, label_indices = np.unique(tile["component"].to_numpy(), return_inverse=True)
    left, right = np.nonzero(np.triu(is_similar, 1))
    roots = labels[
        find_component_roots(len(labels), label_indices[left], label_indices[right])
    ]
    return pa.table({"a": labels[roots != labels], "b": roots[roots != labels]})


def _assign_tiles(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each candidate's ``node`` and ``component`` with its assigned ``tiles``.

    Within a candidate group, probe nodes (``roams``) and non-probe nodes are hash-partitioned into
    separate blocks. A tile pairs a probe block with any block, so each probe node is compared with
    every node in its group.
    """
    candidates = materialize(candidates)

    def stats_expr(condition: str) -> str:
        load_expr = f"sum(if({condition}, size + {_SET_OVERHEAD}, 0))"
        return f"struct(count_if({condition}) AS sets, {load_expr} AS load)"

    aggregates = to_aliased_columns(
        roaming=stats_expr("roams"), seated=stats_expr("NOT roams")
    )
    group_stats = materialize(
        candidates.groupBy("meeting").agg(*aggregates).filter("roaming.sets > 0")
    )
    comparisons_expr = (
        "nvl(sum(double(roaming.sets) * (roaming.sets / 2 + seated.sets)), 0D)"
    )
    (num_comparisons,) = group_stats.selectExpr(comparisons_expr).first()
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sets_per_block = max(
        math.ceil(math.sqrt(num_comparisons / num_partitions)), _MIN_SETS_PER_BLOCK
    )

    def num_blocks_expr(column: str) -> str:
        target_expr = f"greatest({column}.load / {config.block_shingles}, {column}.sets / {sets_per_block})"
        return f"least({column}.sets, ceil({target_expr})) AS {column}"

    block_expr = "if(roams, pmod(xxhash64(node), roaming), roaming + pmod(xxhash64(node), seated))"
    other_blocks_expr = "explode(sequence(0L, roaming + if(roams, seated, 0L) - 1))"
    tile_expr = "xxhash64(meeting, least(own, other), greatest(own, other))"
    return (
        Lookup.of(
            group_stats.selectExpr(
                "meeting", num_blocks_expr("roaming"), num_blocks_expr("seated")
            )
        )
        .joined_to(candidates, ["meeting"])
        .selectExpr("*", f"{block_expr} AS own", f"{other_blocks_expr} AS other")
        .filter("own != other OR roaming + seated = 1")
        .groupBy("node", "component")
        .agg(*to_aliased_columns(tiles=f"collect_list({tile_expr})"))
    )


def _compare_candidates(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components of ``candidates`` (meeting, node, component, size, roams)."""
    assigned = Lookup.of(_assign_tiles(candidates, config)).joined_to(
        sets.select("node", "shingles"), ["node"]
    )
    by_tile = assigned.selectExpr(
        "explode(tiles) AS tile", "component", "shingles"
    ).groupBy("tile")
    return by_tile.applyInArrow(
        lambda tile: _find_spanning_edges(tile, config.percent), "a long, b long"
    )


def _build_lsh_candidates(sets: DataFrame) -> DataFrame:
    """Group each node with its bucket representatives.

    A group's probe nodes are its representative and the member with the largest total bucket size.
    """
    memberships = sets.selectExpr(
        "node", "size", "company", "explode(hosts || array(node)) AS meeting"
    )
    groups = memberships.groupBy("meeting").agg(
        *to_aliased_columns(
            present="count(*)", central="max(struct(company, node)).node"
        )
    )
    candidates = Lookup.of(groups.filter("present > 1").drop("present")).joined_to(
        memberships, ["meeting"]
    )
    is_probe_expr = "node IN (meeting, central) AS roams"
    return candidates.selectExpr(
        "meeting", "node", "node AS component", "size", is_probe_expr
    )


def _with_component_labels(df: DataFrame, components: Lookup) -> DataFrame:
    joined = components.joined_to(df, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_cross_component_keys(
    df: DataFrame, key: str, **aggregates: str
) -> DataFrame:
    """Keep rows whose ``key`` spans multiple components, adding the given per-key aggregates."""
    groups = df.groupBy(key).agg(
        *to_aliased_columns(divided="min(component) < max(component)", **aggregates)
    )
    return Lookup.of(groups.filter("divided").drop("divided")).joined_to(df, [key])


def _select_prefix_shingles(unresolved: DataFrame, percent: int) -> DataFrame:
    """Select shingles that could be a node's first overlap with a match in another component.

    Nodes in different components can only share shingles that occur in multiple components. With
    those ordered from rarest to most frequent, the overlap of two nodes is at most either node's
    suffix length (``rest``) from their first shared shingle. That suffix must be long enough to
    meet the threshold, which gives an upper bound (``reach``) on the other node's size.
    """
    occurrences = unresolved.selectExpr(
        "node", "component", "size", "explode(shingles) AS shingle"
    )
    component_bounds = {"lowest": "min(component)", "highest": "max(component)"}
    frequency_window = Window.partitionBy("node").orderBy(desc("owners"), "shingle")
    prefixes = materialize(
        with_group_aggregates(
            occurrences, "shingle", owners="count(*)", **component_bounds
        )
        .filter("lowest < highest")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * rest >= {percent} * size")
        .withColumn("reach", expr(f"({100 + percent} * rest) div {percent} - size"))
        .drop("owners", "rest", *component_bounds)
    )
    with_bounds = _filter_cross_component_keys(
        prefixes, "shingle", smallest="min(size)", widest="max(reach)"
    )
    within_bounds = with_bounds.filter("reach >= smallest AND size <= widest")
    return within_bounds.select("shingle", "node", "component", "size")


def _build_prefix_candidates(prefixes: DataFrame) -> DataFrame:
    """Group nodes that share a prefix shingle. Nodes outside a group's largest component are probes.

    Shingles that occur in nearly the same nodes share a group, so those nodes are compared once.
    """
    shared_prefixes = _filter_cross_component_keys(
        prefixes, "shingle", first="min(node)"
    )
    with_min_neighbor = materialize(
        shared_prefixes.withColumn(
            "home", F.min("first").over(Window.partitionBy("node"))
        )
    )
    assigned = _filter_cross_component_keys(
        with_min_neighbor, "shingle", meeting="min(home)"
    )
    candidates = materialize(
        assigned.select("meeting", "node", "component", "size").distinct()
    )
    component_sizes = candidates.groupBy("meeting", "component").agg(
        *to_aliased_columns(load="sum(size)")
    )
    largest = component_sizes.groupBy("meeting").agg(
        *to_aliased_columns(main="max(struct(load, component)).component")
    )
    with_largest = Lookup.of(largest).joined_to(candidates, ["meeting"])
    return with_largest.selectExpr(*candidates.columns, "component != main AS roams")


def _compute_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's fingerprint and its group's canonical row (``least_*``, null if unique)."""
    fingerprints = _compute_fingerprints(documents, config)
    nodes = _build_nodes(fingerprints)
    members = _find_bucket_members(nodes)
    candidates = _select_bucket_representatives(members).join(
        nodes.select("node", "least.*"), "node"
    )
    sets = _with_shingle_sets(documents, candidates.drop("nameless", "doc_id"), config)

    # With only two probe nodes per group, smaller blocks balance tasks with almost no replication.
    small_block_config = replace(config, block_shingles=config.block_shingles // 4 + 1)
    components = connected_components(
        _compare_candidates(_build_lsh_candidates(sets), sets, small_block_config)
    )
    unresolved_nodes = _filter_cross_component_keys(
        _with_component_labels(members, components), "band"
    ).select("node", "component")
    unresolved = Lookup.of(unresolved_nodes.distinct())
    if unresolved.rows:
        prefixes = _select_prefix_shingles(
            unresolved.joined_to(sets, ["node"]), config.percent
        )
        if not prefixes.isEmpty():
            edges = _compare_candidates(
                _build_prefix_candidates(prefixes), sets, config
            )
            components = connected_components(edges.union(components.frame))

    duplicates = (
        components.joined_to(nodes, ["node"], "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(*_DIGEST, "least", "nvl(component, node) AS component")
    )
    canonical_rows = Lookup.of(
        duplicates.groupBy("component").agg(*to_aliased_columns(least="min(least)"))
    )
    with_canonical = canonical_rows.joined_to(duplicates.drop("least"), ["component"])
    canonical_exprs = (
        f"least.{name} AS least_{name}" for name in ["doc_id", *_ROW_KEY]
    )
    return Lookup.of(with_canonical.selectExpr(*_DIGEST, *canonical_exprs)).joined_to(
        fingerprints, _DIGEST, "left"
    )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own id. Words are split on ASCII whitespace, and A to Z are
    lowercased. A text shorter than one shingle counts as a single shingle. A null or wordless text
    has no shingles and matches nothing. Every match is verified on the full shingle sets, stored as
    64-bit hashes.

    Rows that share an id are treated as separate documents. Null ids sort last. Other columns are
    ignored, and empty input returns no rows. The input is read twice and must be deterministic.
    """
    component_id_expr = "if(least_id_key IS NULL, doc_id, least_doc_id)"
    return _compute_duplicate_groups(documents, config).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_id_expr} AS component_id",
        f"doc_id <=> {component_id_expr} AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with columns unchanged.

    The row with the minimum ``doc_id`` is kept. Rows without words belong to no group and are all
    kept.
    """
    duplicates = _compute_duplicate_groups(documents, config).filter(
        "least_id_key IS NOT NULL"
    )
    is_canonical_expr = "bool_and(id_key = least_id_key AND text_key = least_text_key)"
    key_flags = duplicates.groupBy(*_ROW_KEY).agg(
        *to_aliased_columns(leads=is_canonical_expr, repeated="count(*) > 1")
    )
    duplicate_keys = Lookup.of(
        key_flags.filter("repeated OR NOT leads").drop("repeated")
    )
    flagged = duplicate_keys.joined_to(
        pack_row(documents, **_row_key_columns()), _ROW_KEY, "left"
    )
    deduplicated = flagged.filter("leads IS NULL")
    if not duplicate_keys.frame.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("leads").dropDuplicates(_ROW_KEY)
        )
    return unpack_row(deduplicated)
