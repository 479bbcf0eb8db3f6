"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Identical texts are deduplicated into one set, ordered by shingle frequency (``shingle_sets``).
   Equivalent sets are merged too: matching sets of equal size that differ only in shingles no other
   text has, e.g. a template filled with serial numbers. Any other text is equally similar to each.
2. Blocking: similar sets share one of their rarest shingles. Each such shingle uses its smallest
   set id as the block key, so near-duplicates land in a few blocks rather than one per shingle.
3. Each block is joined using a prefix tree (``prefix_tree``). Large blocks are split into tiles,
   and each tile pair is joined independently. More cores give smaller tiles but the same result.
4. Tasks emit link counts and a spanning forest instead of all pairs, and ``components`` merges
   the forests into connected components.

Near-duplicates that are not equivalent have quadratically many links, and counting them requires
every tile pair. Clustering alone is cheaper: all tiles are joined with the first, and then only
the sets still outside the block's largest cluster are compared with the rest.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import lengths_to_offsets, null_to_empty
from cartcast.llm.components import connected_components
from cartcast.llm.prefix_tree import (
    build_bit_matrix,
    reindex_shared_tokens,
    find_similar_sets,
)
from cartcast.llm.rows import content_hash, text_digest, unwrap_rows, wrap_rows
from cartcast.llm.shingle_sets import build_ordered_shingle_sets, unpack_arrays
from cartcast.operators.frames import splittable_join
from cartcast.runtime import materialize, shuffle_width

# Token budget per tile. Each set adds a fixed overhead, which also limits the sets per tile.
TILE_TOKENS = 1 << 20
_SET_OVERHEAD_TOKENS = 512
# Broadcast the lookup table of duplicated texts up to this many rows to avoid a shuffle.
MAX_BROADCAST_TEXTS = 250_000


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_tokens: int = TILE_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) into connected components of the similarity graph.

    Text is split on ASCII whitespace, with A to Z lowercased. Two rows are linked if the Jaccard
    similarity of their shingle sets is at least ``percent`` (1 to 100), threshold included. A text
    shorter than a shingle counts as one shingle. Shingles are compared by 58-bit hashes.

    Returns one row per input row, including duplicates; other input columns are ignored:
        doc_id, digest: the row's id and the SHA-256 of its text.
        n_shingles: the shingle set size. Null or blank text has no shingles and no links.
        component_id: the smallest ``doc_id`` in the cluster, including the row's own. A row with a
            null id is linked as usual, but never supplies the cluster id.
        n_links: the number of other rows linked to this one; only present with ``count_links``.
        class_key: a cluster key, unique even with null or duplicate ids; null for unlinked rows.
    """
    hashed_docs = docs.select(
        "doc_id", text_digest().alias("digest"), null_to_empty("text").alias("text")
    )
    doc_digests = materialize(
        hashed_docs.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
    )
    total_bytes = doc_digests.agg(F.sum("bytes")).first()[0] or 0
    sets = materialize(
        build_ordered_shingle_sets(
            hashed_docs.drop("doc_id"), total_bytes, shingle_words, percent
        )
    )
    digest_counts = doc_digests.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc")
    )
    keyed_sets = sets.select(
        "digest", "set_id", "size", _equivalence_key(percent).alias("twin_key")
    )
    sets_with_counts = materialize(keyed_sets.join(digest_counts, "digest"))
    min_aggs = (F.min(name).alias(name) for name in ("set_id", "size", "first_doc"))
    representatives = materialize(
        sets_with_counts.groupBy("twin_key").agg(
            *min_aggs, F.sum("copies").alias("copies")
        )
    )

    block_members = _assign_blocks(sets, representatives)
    tile_tokens = min(tile_tokens, _compute_balanced_tile_size(block_members))
    if count_links:
        edges = _links(
            _assign_tiles(block_members, F.lit(True), tile_tokens), sets, percent
        )
        roots = connected_components(edges)
    else:
        edges, roots = _find_spanning_edges(block_members, sets, percent, tile_tokens)
    linked_sets = (
        edges.selectExpr("node", "node AS root", "links")
        .unionByName(roots.withColumn("links", F.lit(0)))
        .groupBy(F.col("node").alias("set_id"))
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )
    sets_with_roots = representatives.join(linked_sets, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    component_ids = sets_with_roots.groupBy("root").agg(
        F.min("first_doc").alias("component_id")
    )
    set_clusters = splittable_join(sets_with_roots, component_ids, ["root"])
    digest_clusters = splittable_join(
        sets_with_counts.select("digest", "twin_key"), set_clusters, ["twin_key"]
    )
    return splittable_join(doc_digests, digest_clusters, ["digest"]).selectExpr(
        "doc_id",
        "digest",
        "size AS n_shingles",
        "IF(size > 0, component_id, doc_id) AS component_id",
        *(
            ["IF(size > 0, coalesce(links, 0) + copies - 1, 0) AS n_links"]
            if count_links
            else []
        ),
        "IF(size > 0 AND (links IS NOT NULL OR copies > 1), root, NULL) AS class_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    broadcast_texts: int = MAX_BROADCAST_TEXTS,
) -> DataFrame:
    """Keep one row per ``cluster_by_jaccard`` cluster, preserving all columns.

    The row with the smallest ``doc_id`` (nulls last) is kept, only once even if it is duplicated.
    Rows with no words belong to no cluster and are all kept.
    """
    clusters = cluster_by_jaccard(docs, shingle_words, percent, count_links=False)
    linked_docs = materialize(clusters.where("class_key IS NOT NULL"))
    min_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    digest_clusters = linked_docs.select("digest", "class_key").distinct()
    canonical_docs = linked_docs.groupBy("class_key").agg(min_doc)
    canonical_lookup = materialize(
        splittable_join(digest_clusters, canonical_docs, ["class_key"])
    )
    if canonical_lookup.count() <= broadcast_texts:
        canonical_lookup = F.broadcast(canonical_lookup)

    wrapped = wrap_rows(docs, digest=text_digest())
    joined = wrapped.join(canonical_lookup.select("digest", "first"), "digest", "left")
    canonical_rows = joined.where(
        "digest = first.digest AND row.doc_id <=> first.doc_id"
    )
    deduplicated = canonical_rows.groupBy("digest").agg(
        F.min_by("row", content_hash()).alias("row")
    )
    return unwrap_rows(joined.where("first IS NULL")).union(unwrap_rows(deduplicated))


def _equivalence_key(percent: int) -> Column:
    """Key sets by size and shared tokens if those tokens meet the threshold, else by set id."""
    shared_count = F.octet_length("tokens") / np.dtype(np.uint64).itemsize
    meets_threshold = shared_count * (100 + percent) >= 2 * percent * F.col("size")
    content_key = F.unhex(F.sha2(F.concat("tokens", _as_bytes("size")), 256))
    return F.when(meets_threshold, content_key).otherwise(_as_bytes("set_id"))


def _as_bytes(number: str) -> Column:
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def _assign_blocks(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return one row per candidate set and ``block`` in its ``blocks``."""
    prefixes = sets.select("set_id", F.explode("prefix").alias("token"))
    token_blocks = (
        prefixes.groupBy("token")
        .agg(F.min("set_id").alias("block"), F.count("*").alias("sets"))
        .where("sets > 1")
    )
    candidates = materialize(
        splittable_join(prefixes, token_blocks, ["token"])
        .groupBy("set_id")
        .agg(F.collect_set("block").alias("blocks"))
        .join(representatives.select("set_id", "size", "copies"), "set_id")
    )
    return candidates.withColumn("block", F.explode("blocks"))


def _compute_balanced_tile_size(block_members: DataFrame) -> int:
    """Return the tile size that makes each block's task count proportional to its pair count."""
    weight = F.sum(F.col("size") + _SET_OVERHEAD_TOKENS).alias("weight")
    total_pairs = (
        block_members.groupBy("block")
        .agg(weight)
        .agg(F.sum(F.pow("weight", 2) / 2))
        .first()[0]
    )
    return ceil(sqrt((total_pairs or 1) / shuffle_width(block_members.sparkSession)))


def _assign_tiles(
    block_members: DataFrame, needs_comparison: Column, tile_tokens: int
) -> DataFrame:
    """Hash-partition each block into ``tiles``; sets to compare fill the first ``open_tiles``."""

    def count_tiles(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("size") + _SET_OVERHEAD_TOKENS))
        return F.least(F.ceil(weight / tile_tokens), F.count_if(condition))

    tile_counts = block_members.groupBy("block").agg(
        count_tiles(needs_comparison).alias("open_tiles"),
        (count_tiles(needs_comparison) + count_tiles(~needs_comparison)).alias("tiles"),
    )
    closed_tile = F.expr("open_tiles + pmod(xxhash64(set_id), tiles - open_tiles)")
    tile = F.when(
        needs_comparison, F.expr("pmod(xxhash64(set_id), open_tiles)")
    ).otherwise(closed_tile)
    with_tile_counts = splittable_join(
        block_members, tile_counts.where("open_tiles > 0"), ["block"]
    )
    return with_tile_counts.withColumn("tile", tile)


def _links(tiled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Run ``_join_tiles`` on each tile pair in a block that includes one of its ``open_tiles``."""

    def join_tiles(tile_pair: pa.Table) -> pa.Table:
        return _join_tiles(tile_pair, percent)

    partner_expr = "explode(sequence(0, if(tile < open_tiles, tiles, open_tiles) - 1))"
    return materialize(
        tiled.join(sets.where("size(prefix) > 0").select("set_id", "tokens"), "set_id")
        .withColumn("partner", F.expr(partner_expr))
        .selectExpr(
            *("block", "tile", "set_id", "size", "copies", "tokens"),
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
            "filter(blocks, earlier -> earlier < block) AS earlier_blocks",
        )
        .groupBy("block", "low_tile", "high_tile")
        .applyInArrow(join_tiles, "node BIGINT, neighbour BIGINT, links BIGINT")
    )


def _find_spanning_edges(
    block_members: DataFrame, sets: DataFrame, percent: int, tile_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges spanning each component of the similarity graph, and those components.

    A pair is skipped only if both sets are already known to be in the same cluster.
    """
    tiled = materialize(_assign_tiles(block_members, F.lit(True), tile_tokens))
    edges = _links(tiled.withColumn("open_tiles", F.lit(1)), sets, percent)
    roots = connected_components(edges)
    remaining = tiled.where("tile > 0").select(block_members.columns)
    if remaining.isEmpty():
        return edges, roots

    remaining = remaining.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    remaining = remaining.withColumn("root", F.coalesce("root", "set_id"))
    cluster_sizes = remaining.groupBy("block", "root").count()
    largest_clusters = cluster_sizes.groupBy("block").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    remaining = materialize(splittable_join(remaining, largest_clusters, ["block"]))
    extra_edges = _links(
        _assign_tiles(remaining, F.expr("root != largest.root"), tile_tokens),
        sets,
        percent,
    )
    return edges.union(extra_edges), connected_components(
        extra_edges.drop("links").union(roots)
    )


def _join_tiles(tile_pair: pa.Table, percent: int) -> pa.Table:
    """Join two tiles, returning each matched set's minimum reachable id and linked row count."""
    set_ids, sizes, row_counts, tile_ids = (
        tile_pair[c].to_numpy() for c in ("set_id", "size", "copies", "tile")
    )
    build_indices = np.flatnonzero(tile_ids == tile_pair["low_tile"].to_numpy())
    probe_indices = np.flatnonzero(tile_ids == tile_pair["high_tile"].to_numpy())
    paths = reindex_shared_tokens(*unpack_arrays(tile_pair["tokens"], np.uint64))
    blocks = tile_pair["earlier_blocks"].combine_chunks()
    earlier_block_bits = build_bit_matrix(
        reindex_shared_tokens(
            blocks.flatten().to_numpy(),
            lengths_to_offsets(blocks.value_lengths().to_numpy()),
        )
    )

    roots = set_ids.copy()
    link_counts = np.zeros_like(set_ids)
    is_linked = np.zeros(len(set_ids), dtype=bool)
    for index, matches in find_similar_sets(
        paths, sizes, build_indices, probe_indices, percent
    ):
        is_linked[index] = is_linked[matches] = True
        # Count a pair that shares several blocks only in the first of them.
        new_matches = matches[
            ~(earlier_block_bits[matches] & earlier_block_bits[index]).any(axis=1)
        ]
        link_counts[new_matches] += row_counts[index]
        link_counts[index] += row_counts[new_matches].sum()
        matched_roots = np.append(roots[matches], roots[index])
        if matched_roots.min() < matched_roots.max():
            roots[
                np.isin(roots, matched_roots[matched_roots > matched_roots.min()])
            ] = matched_roots.min()
    return pa.table({"node": set_ids, "neighbour": roots, "links": link_counts}).filter(
        is_linked
    )
