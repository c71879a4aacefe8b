"""Exact Jaccard similarity self-join on word shingles, returned as connected components.

See `segments` for the signature scheme. The join runs in four stages:

1. *Prefiltering* compares only the segment subsets of all texts. Most texts share so few that the
   pigeonhole principle rules out any match, so they skip the remaining stages.
2. The remaining texts are deduplicated and *indexed* by their subsets and one-deletion
   neighbourhoods. Each text allocates its probe budget to the shortest posting lists.
3. Texts that share posting lists are co-located in *tiles* (size-bounded partitions) and joined
   locally. This clusters a near-duplicate group of any size without enumerating its pairs.
4. Each text then *probes* the other tiles where its posting lists still contain a text from a
   different component.

Candidates are generated from 64-bit hashes and verified against the actual words. `count_links`
derives most links within a near-duplicate group from a histogram of each text's closeness to the
group's representative (its `head`). Only the pairs that the histogram can't guarantee are verified,
and their counts are aggregated per tile.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from peerlake.llm.frames import (
    broadcast_if_small,
    cogroup,
    column,
    fingerprint,
    limit_arrow_batches,
    num_partitions_for,
    short_lived_shuffles,
)
from peerlake.llm.parcels import MESSAGE_SCHEMA, relay
from peerlake.llm.segment_index import (
    INDEXED,
    LINKS,
    PARTNERS,
    SEATED,
    SHARED,
    emit_segment_signatures,
    choose_probes,
    count_matches,
    count_shared,
    cluster_local_texts,
    link_remote_texts,
    compute_posting_list_stats,
    emit_postings,
)
from peerlake.llm.segments import Similarity, hashed_shingles
from peerlake.llm.words import map_texts
from peerlake.operators.graph import symmetrize_edges, connected_components
from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize, materialize_counted, materialize_with

# Bytes of text per index block or tile. Prefilter partitions are `_SCREENED_TILES` times as large.
TILE_BYTES = 1 << 20

_SCREENED_TILES = 12
# Tile size multiplier for link counting, since a text is replicated to every tile that it probes.
_COUNTED_TILES = 4
_WITHIN_REACH = "least_size <= least(size, reach) AND size <= most_reach"


class _Tiling(NamedTuple):
    tiles: int
    tile_bytes: int

    def place(self, texts: DataFrame, group: str) -> DataFrame:
        """Add a `tile` column, giving each group as many consecutive tiles as its size requires."""
        spans = texts.groupBy(group).agg(
            F.ceil(F.sum("bytes") / self.tile_bytes).alias("span")
        )
        first_tile = F.pmod(F.xxhash64(group), F.lit(self.tiles))
        tile = (first_tile + F.pmod(F.xxhash64("node"), "span")) % self.tiles
        return (
            lookup(texts, spans, group, "inner").withColumn("tile", tile).drop("span")
        )


class _Corpus(NamedTuple):
    """Intermediate results for a prefiltered and indexed corpus."""

    # (doc_id, key, fingerprint, n_shingles, bytes) per row. `key` is a short hash of its text.
    members: DataFrame
    # (node, fingerprint) per distinct text that passed the prefilter.
    nodes: DataFrame
    # The indexed candidate texts and their home tile assignments: (node, head, bytes, tile).
    indexed: DataFrame
    homes: DataFrame
    # Results of the tile-local joins, with schema `SEATED`.
    seated: DataFrame
    similarity: Similarity
    tiling: _Tiling


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id) for each row.

    `component_id` is the lowest id in the row's connected component, and is null only if all of its
    ids are null. The similarity threshold is inclusive. Duplicate rows are preserved, empty input
    gives empty output, and other columns are ignored.

    Texts are split on ASCII whitespace, and A-Z is lowercased before comparison. A text with fewer
    words than a shingle counts as one shingle. A text that is null or has no words has no shingles
    and matches nothing. Very long texts are processed whole. If one has a near duplicate, a task
    needs about 27 times the text's size in memory on top of its input.
    """
    with short_lived_shuffles(docs.sparkSession):
        members = _assign_classes(
            _prepare_corpus(docs, doc_id, text, similarity, tile_bytes)
        )
    return _assign_component_ids(members).select("doc_id", "n_shingles", "component_id")


def count_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the result of `find_near_duplicates` plus `n_links`, the number of other similar rows.

    Each exact duplicate or repeated row counts once, regardless of its id. Rows without words have
    no links. Pairs are never materialized: exact duplicates and near duplicates well above the
    threshold are only counted, while those close to it are compared pairwise in size-bounded tiles.
    """
    with short_lived_shuffles(docs.sparkSession):
        corpus = _prepare_corpus(docs, doc_id, text, similarity, tile_bytes)
        members = _assign_classes(corpus._replace(members=_with_link_counts(corpus)))
    return _assign_component_ids(members).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest id in each component, with its columns unchanged.

    Ties between rows with the same id and text are broken arbitrarily. All rows without words are
    kept.
    """

    def build_row_key(row_id: Column, key: Column) -> Column:
        return F.struct(
            row_id.isNull().alias("no_id"), row_id.alias("id"), key.alias("key")
        )

    with short_lived_shuffles(docs.sparkSession):
        corpus = _prepare_corpus(docs, doc_id, text, similarity, TILE_BYTES)
        members = _assign_classes(corpus).where("n_shingles > 0")
    keyed_members = members.withColumn(
        "identity", build_row_key(F.col("doc_id"), F.col("key"))
    )
    key_counts = keyed_members.groupBy("class", "identity").count()
    canonical_keys = key_counts.groupBy("class").agg(F.min("identity").alias("winner"))
    duplicate_keys, stats = materialize_with(
        lookup(key_counts, canonical_keys, "class")
        .where("identity != winner OR count > 1")
        .selectExpr("identity", "identity = winner AS wins"),
        F.struct(
            F.count("*").alias("rows"), F.count_if("wins").alias("repeated_winners")
        ),
    )
    duplicate_keys = broadcast_if_small(duplicate_keys, stats.rows)
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        build_row_key(column(doc_id), F.xxhash64(column(text))).alias("identity"),
    )
    deduplicated = keyed_docs.join(duplicate_keys, "identity", "left_anti")
    if stats.repeated_winners:
        tied_docs = keyed_docs.join(
            duplicate_keys.where("wins"), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(tied_docs.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def _prepare_corpus(
    docs: DataFrame, doc_id: str, text: str, similarity: Similarity, tile_bytes: int
) -> _Corpus:
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            f"{similarity} needs a shingle of some words and a percentage above 0"
        )
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        column(doc_id).alias("doc_id"),
        column(text).alias("text"),
        F.xxhash64(column(text)).alias("key"),
        fingerprint(column(text)).alias("fingerprint"),
    )

    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(hashed_shingles(batch, similarity.words).sizes)

    sizes = {
        "n_shingles": map_texts(count_shingles, "bigint", F.col("text")),
        "bytes": _text_bytes(),
    }
    members, total_bytes = materialize_with(
        texts.withColumns(sizes).drop("text"), F.sum("bytes")
    )
    parts = num_partitions_for(total_bytes, _SCREENED_TILES * tile_bytes)
    candidates, candidate_bytes = _filter_candidates(texts, similarity, parts)
    tiling = _Tiling(num_partitions_for(candidate_bytes, tile_bytes), tile_bytes)
    indexed = _build_index(candidates, similarity, tiling.tiles)
    home_tiles = _assign_home_tiles(indexed, tiling)
    clusters = _join_within_tiles(indexed, home_tiles, similarity)
    return _Corpus(
        members,
        candidates.drop("text"),
        indexed,
        home_tiles,
        clusters,
        similarity,
        tiling,
    )


def _assign_classes(corpus: _Corpus) -> DataFrame:
    """Return the members with an equivalence `class` column in place of fingerprint and bytes."""
    labelled = _label(corpus)
    labelled = _merge_labels(labelled, _join_across_tiles(corpus, labelled))
    text_labels = corpus.nodes.join(labelled, "node").select("fingerprint", "label")
    class_id = F.coalesce(F.col("label").cast("string").cast("binary"), "fingerprint")
    classified = lookup(corpus.members, text_labels, "fingerprint").withColumn(
        "class", class_id
    )
    return materialize(classified.drop("fingerprint", "bytes", "label"))


def _assign_component_ids(members: DataFrame) -> DataFrame:
    min_ids = members.groupBy("class").agg(F.min("doc_id").alias("lowest"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(
        F.col("doc_id")
    )
    return lookup(members, min_ids, "class").withColumn("component_id", component_id)


def _with_link_counts(corpus: _Corpus) -> DataFrame:
    """Return the members with an `n_links` column.

    Texts that share a head and are all guaranteed to match each other are tiled separately, so they
    only probe tiles with texts that are further from that head or belong to another one.
    """
    members, nodes, indexed, home_tiles, clusters, similarity, tiling = corpus
    tiling = _Tiling(
        num_partitions_for(tiling.tiles, _COUNTED_TILES),
        tiling.tile_bytes * _COUNTED_TILES,
    )
    copy_counts = members.where("n_shingles > 0").groupBy("fingerprint").count()
    copy_counts = materialize(copy_counts.withColumnRenamed("count", "copies"))
    group_members = materialize(
        nodes.join(copy_counts, "fingerprint")
        .join(home_tiles, "node")
        .join(clusters.where("slack IS NOT NULL"), "node")
        .select("node", "copies", "bytes", "head", "slack")
        .withColumn("family", F.xxhash64("head", F.col("slack") < 0))
    )
    texts = materialize(
        indexed.drop("weights").join(tiling.place(group_members, "family"), "node")
    )
    needs_verification = (
        "lowest_head != head OR highest_head != head OR lowest_slack + slack < 0"
    )
    routed_probes = _route_probes(texts, ["head", "slack"], needs_verification)
    match_counts = (
        _seat_visitors(texts, routed_probes, ["copies", "head", "slack"], tiling)
        .applyInArrow(
            lambda local, remote: count_matches(local, remote, similarity), PARTNERS
        )
        .union(_count_guaranteed_matches(group_members))
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )
    link_counts = copy_counts.join(
        nodes.join(match_counts, "node"), "fingerprint", "left"
    ).selectExpr("fingerprint", "copies - 1 + zeroifnull(partners) AS n_links")
    return lookup(members, materialize(link_counts), "fingerprint").fillna(
        {"n_links": 0}
    )


def _count_guaranteed_matches(group_members: DataFrame) -> DataFrame:
    """Return (node, partners), counting the matches that need no verification.

    These are the other texts with the same head and enough slack, including their exact duplicates.
    The window has one row per slack value, so its size depends only on the size of the head.
    """
    slack_window = Window.partitionBy("head").orderBy(F.desc("needed"))
    cumulative_counts = (
        group_members.selectExpr(
            "head", "stack(2, slack, copies, -slack, 0L) AS (needed, copies)"
        )
        .groupBy("head", "needed")
        .agg(F.sum("copies").alias("copies"))
        .select("head", "needed", F.sum("copies").over(slack_window).alias("texts"))
    )
    with_required_slack = group_members.withColumn("needed", -F.col("slack"))
    return lookup(
        with_required_slack, cumulative_counts, ["head", "needed"]
    ).selectExpr("node", "texts - IF(slack >= 0, copies, 0) AS partners")


def _text_bytes() -> Column:
    return F.octet_length("text").alias("bytes")


def _filter_candidates(
    texts: DataFrame, similarity: Similarity, parts: int
) -> tuple[DataFrame, int]:
    """Return the distinct candidate texts as (node, fingerprint, text), and their total bytes."""
    signatures = texts.select("key", "text").mapInArrow(
        lambda batches: emit_segment_signatures(batches, similarity, parts),
        MESSAGE_SCHEMA,
    )
    candidate_keys, num_keys = materialize_counted(
        relay(signatures, parts)
        .groupBy("target")
        .applyInArrow(count_shared, SHARED)
        .groupBy("key", "spare")
        .agg(F.sum("shared").alias("shared"))
        .where("shared > spare div 2")
        .select("key")
    )
    candidates = (
        texts.join(broadcast_if_small(candidate_keys, num_keys), "key", "left_semi")
        .select("fingerprint", "text")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    return materialize_with(candidates, F.sum(_text_bytes()))


def _build_index(
    candidates: DataFrame, similarity: Similarity, parts: int
) -> DataFrame:
    """Return the candidates that may still have a match, with their posting lists and probes."""

    def build_postings(key: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        return emit_postings(key[0].as_py(), texts, similarity, parts)

    def compute_stats(key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        return compute_posting_list_stats(key[0].as_py(), messages, parts)

    def select_probes(texts: pa.Table, messages: pa.Table) -> pa.Table:
        return choose_probes(texts, messages, similarity)

    block = F.pmod(F.xxhash64("node"), F.lit(parts)).alias("block")
    blocks = candidates.select(block, "node", "text").groupBy("block")
    postings = relay(blocks.applyInArrow(build_postings, MESSAGE_SCHEMA), parts)
    stats = relay(
        postings.groupBy("target").applyInArrow(compute_stats, MESSAGE_SCHEMA), parts
    )
    return materialize(
        blocks.cogroup(stats.groupBy("target")).applyInArrow(select_probes, INDEXED)
    )


def _assign_home_tiles(indexed: DataFrame, tiling: _Tiling) -> DataFrame:
    """Return (node, head, bytes, tile) for each text, co-locating texts that share a head.

    The head of a posting list is its text with the lowest `oddity`. Each text is assigned the head
    with the highest total weight across its postings.
    """
    postings = indexed.selectExpr(
        "node", "oddity", "inline(arrays_zip(lists, weights)) AS (list, weight)"
    )
    head = F.min(F.struct("oddity", "node"))["node"].alias("head")
    group_members = (
        lookup(postings, postings.groupBy("list").agg(head), "list", "inner")
        .groupBy("node", "head")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(F.max_by("head", "weight").alias("head"))
        .join(indexed.select("node", _text_bytes()), "node")
    )
    return tiling.place(materialize(group_members), "head")


def _join_within_tiles(
    indexed: DataFrame, home_tiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Cluster each tile locally, replicating each head to all its group's tiles to connect them."""
    assignments = (
        home_tiles.selectExpr(
            "tile", "stack(2, node, head, head, NULL) AS (node, head)"
        )
        .groupBy("tile", "node")
        .agg(F.bool_or(F.isnull("head")).alias("is_head"), F.max("head").alias("head"))
    )
    return materialize(
        lookup(assignments, indexed.drop("weights"), "node", "inner")
        .groupBy("tile")
        .applyInArrow(lambda texts: cluster_local_texts(texts, similarity), SEATED)
    )


def _label(corpus: _Corpus) -> DataFrame:
    """Return (node, bytes, head, home, label) per text. Texts with the same label are connected."""
    home_tiles, clusters = corpus.homes, corpus.seated
    labels = clusters.groupBy("node").agg(F.min("dst").alias("label"))
    edges = (
        lookup(clusters, labels, "node")
        .where("label != dst")
        .selectExpr("label AS src", "dst")
    )
    labelled = home_tiles.withColumnRenamed("tile", "home").join(labels, "node")
    return materialize(_merge_labels(labelled, edges))


def _join_across_tiles(corpus: _Corpus, labelled: DataFrame) -> DataFrame:
    """Return edges between labels, found among candidate pairs with different home tiles.

    Texts are repartitioned by `family`, which separates the texts in a head's component from the
    rest of its group. The many texts of a large component therefore only probe the tiles of the few
    outside it.
    """
    indexed = corpus.indexed
    similarity = corpus.similarity
    tiling = corpus.tiling
    with_heads = lookup(
        labelled, labelled.selectExpr("node AS head", "label AS head_label"), "head"
    )
    group_key = F.xxhash64("head", F.col("label") == F.col("head_label"))
    assignments = tiling.place(with_heads.withColumn("family", group_key), "family")
    texts = materialize(indexed.join(assignments, "node"))
    needs_probe = (
        "(lowest_label != label OR highest_label != label) "
        "AND (lowest_home != home OR highest_home != home)"
    )
    grouped = _seat_visitors(
        texts, _route_probes(texts, ["label", "home"], needs_probe), ["label"], tiling
    )
    return grouped.applyInArrow(
        lambda local, remote: link_remote_texts(local, remote, similarity), LINKS
    )


def _seat_visitors(
    texts: DataFrame, probes: DataFrame, extra_cols: list[str], tiling: _Tiling
) -> PandasCogroupedOps:
    """Cogroup each tile with size-bounded buckets (`lane`) of the texts that probe it.

    Both sides retain `extra_cols`.
    """
    probes = materialize(probes.select("node", "tile", "bytes").distinct())
    buckets = probes.groupBy("tile").agg(
        F.ceil(F.sum("bytes") / tiling.tile_bytes).alias("lanes")
    )
    common_cols = ["node", "text", "size", "reach", *extra_cols]
    build_side = lookup(texts, buckets, "tile", "inner").selectExpr(
        "tile", "explode(sequence(0L, lanes - 1)) AS lane", *common_cols, "lists"
    )
    bucketed_probes = lookup(probes, buckets, "tile", "inner").selectExpr(
        "node", "tile", "pmod(xxhash64(node), lanes) AS lane"
    )
    probe_side = lookup(
        bucketed_probes, texts.select(*common_cols, "probes"), "node", "inner"
    )
    return cogroup(build_side, ["tile", "lane"], probe_side, ["tile", "lane"])


def _route_probes(
    texts: DataFrame, filter_cols: list[str], predicate: str
) -> DataFrame:
    """Pair each probe with every `tile` that may contain a new match.

    `predicate` is a SQL expression that compares the probe's `filter_cols` with their minimum and
    maximum over the posting list's texts in that tile.
    """
    bounds = {"least_size": F.min("size"), "most_reach": F.max("reach")}
    for name in filter_cols:
        bounds |= {f"lowest_{name}": F.min(name), f"highest_{name}": F.max(name)}
    may_match = f"({predicate}) AND {_WITHIN_REACH}"
    postings = texts.withColumn("list", F.explode("lists"))
    probes = texts.selectExpr(
        "node", *filter_cols, "size", "reach", "bytes", "explode(probes) AS list"
    )
    for join_keys, target in ((["list"], "family"), (["list", "family"], "tile")):
        stats = postings.groupBy(*join_keys, target).agg(
            *[v.alias(k) for k, v in bounds.items()]
        )
        probes = (
            lookup(probes, stats, join_keys, "inner").where(may_match).drop(*bounds)
        )
    return probes


def _merge_labels(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each label with the lowest label in its connected component."""
    edges, num_edges = materialize_counted(edges)
    if not num_edges:
        return labelled
    vertices = symmetrize_edges(edges).select(F.col("src").alias("node")).distinct()
    components = materialize(connected_components(vertices, edges))
    min_labels = components.groupBy("component").agg(F.min("node").alias("merged"))
    label_map = lookup(components, min_labels, "component").selectExpr(
        "node AS label", "merged"
    )
    label = F.coalesce("merged", "label")
    return (
        lookup(labelled, label_map, "label").withColumn("label", label).drop("merged")
    )
