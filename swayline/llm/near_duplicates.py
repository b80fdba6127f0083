"""Near-duplicate document clustering using an inverted-index join on MinHash signatures.

1. Index each document under every (coordinate, value) pair of its signature.
2. Apply prefix filtering: sort each document's posting lists by length. The shortest few, its
   prefix, contain all its candidates. Most documents have no candidates and need no further work.
3. Deduplicate identical shingle sets, keeping one representative document for each.
4. Compare each document with its leader, the most central document in those lists, and with a
   bounded tile of that leader's other followers. This connects a cluster of any size in linear time.
5. In a second round of tiles, compare documents that share a prefix list but have not yet been
   compared or connected. If that needs many tiles, first prune using the shingles unique to each
   document, which rules out most candidates, such as pages generated from the same template. Only
   the remaining comparisons can be quadratic.

Each tile counts signature collisions, verifies candidates against their full shingle sets, and
returns a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.llm.batches import map_texts
from swayline.llm.components import connected_components
from swayline.llm.minhash import SimilarityConfig, link_tile, sketch
from swayline.llm.tables import (
    join_on_row_key,
    pack_with_row_key,
    row_key,
    checkpoint_table,
    checkpoint_and_clean_up,
)
from swayline.operators.lookup import LookupTable

# Approximate number of shingles and signature coordinates on each side of a tile.
TILE_VALUES = 128 * 1024
# If both sides of a comparison exceed this many slices, counting shingles is cheaper than tiling.
FEW_SLICES = 4

_CENTRALITY_SORT_KEYS = [
    (name, "descending") for name in ("centrality", "doc_id", "content")
]
# Small enough to keep the shingles in the CPU cache while all coordinates are computed.
_SKETCH_BYTES = 512 * 1024


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest connected doc_id) and kept for each row.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
    shingle size yields one shingle. A null or blank text has no shingles and matches nothing. A row
    with a null doc_id also matches nothing and is kept. Rows that share a doc_id are each evaluated
    on their own text.
    """
    assignments = checkpoint_and_clean_up(
        docs.sparkSession, lambda: _find_component_roots(docs, similarity, tile_values)
    )
    doc_id = F.col("row_key.doc_id")
    component_id = F.col("root.doc_id")
    return assignments.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Keep one row per cluster found by :func:`group_near_duplicates`, preserving all columns.

    The row with the smallest doc_id is kept. If several rows in the cluster share it, one is kept.
    """
    assignments = checkpoint_and_clean_up(
        docs.sparkSession, lambda: _find_component_roots(docs, similarity, tile_values)
    )
    comparable = assignments.filter("n_shingles > 0 AND row_key.doc_id IS NOT NULL")
    key_counts = comparable.groupBy("row_key", "root").count()
    duplicates = checkpoint_table(key_counts.filter("row_key != root OR count > 1"))
    deduplicated = join_on_row_key(
        pack_with_row_key(docs), duplicates.select("row_key"), "left_anti"
    )
    duplicate_root_keys = duplicates.filter("row_key = root").select("row_key")
    if not duplicate_root_keys.isEmpty():
        duplicate_root_rows = join_on_row_key(
            pack_with_row_key(docs), duplicate_root_keys, "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_root_rows.dropDuplicates(["row_key"])
        )
    return deduplicated.select("doc.*")


def _find_component_roots(
    docs: DataFrame, similarity: SimilarityConfig, tile_values: int
) -> DataFrame:
    """Return row_key, n_shingles and root (the smallest row_key in its component) for each row."""
    texts = docs.select(row_key(), "text")
    raw_sketches = _compute_sketches(
        texts, similarity, "n_shingles long, set_key binary"
    )
    sketches = checkpoint_table(
        raw_sketches.withColumn("number", F.monotonically_increasing_id())
    )
    comparable = sketches.filter("n_shingles > 0 AND row_key.doc_id IS NOT NULL")
    representative = F.min(F.struct("row_key", "number", "n_shingles")).alias("first")
    distinct_sets = checkpoint_table(
        comparable.groupBy("set_key").agg(representative, F.count("*").alias("copies"))
    )

    index_join = _InvertedIndexJoin(
        similarity, tile_values, comparable, distinct_sets.select("first.*"), texts
    )
    components = connected_components(index_join.links())
    set_components = distinct_sets.join(
        components, F.col("first.row_key") == F.col("node"), "left"
    )
    clustered_sets = set_components.filter("copies > 1 OR root IS NOT NULL")
    root = F.coalesce("root", "first.row_key").alias("root")
    root_lookup = LookupTable(clustered_sets.select("set_key", root), ["set_key"])
    with_roots = root_lookup.join(sketches.drop("signature"), "left")
    root_if_has_id = F.when(F.isnotnull("row_key.doc_id"), F.col("root"))
    return with_roots.select(
        "row_key", "n_shingles", F.coalesce(root_if_has_id, "row_key").alias("root")
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, extra_columns_ddl: str
) -> DataFrame:
    schema = f"row_key struct<doc_id: long, content: long>, signature array<long>, {extra_columns_ddl}"
    return map_texts(
        texts, partial(sketch, similarity=similarity), schema, _SKETCH_BYTES
    )


class _InvertedIndexJoin:
    """Finds edges among `representatives` that yield the same components as all similar pairs."""

    def __init__(
        self,
        similarity: SimilarityConfig,
        tile_values: int,
        sketches: DataFrame,
        representatives: DataFrame,
        texts: DataFrame,
    ):
        self.similarity = similarity
        self.tile_values = tile_values
        self.prefixes = checkpoint_table(self._prefixes(sketches, representatives))
        self.followers = checkpoint_table(self._followers())
        candidate_texts = join_on_row_key(
            texts, self.followers.select("row_key"), "left_semi"
        )
        distinct_texts = candidate_texts.dropDuplicates(["row_key"])
        self.sets = checkpoint_table(
            _compute_sketches(distinct_texts, similarity, "shingles array<long>")
        )

    def links(self) -> DataFrame:
        leader_edges = checkpoint_table(self._link(self._leader_tiles()))
        candidates = checkpoint_table(self._visits(self._families(leader_edges)))
        remaining_edges = self._link(self._visiting_tiles(self._worthwhile(candidates)))
        return leader_edges.select("row_key", "root").union(
            remaining_edges.select("row_key", "root")
        )

    def _prefixes(self, sketches: DataFrame, representatives: DataFrame) -> DataFrame:
        """Return each set's shortest shared posting lists and their total length (`centrality`)."""
        exploded = sketches.select(
            "number", F.posexplode("signature").alias("coordinate", "value")
        )
        postings = exploded.withColumn("list", F.xxhash64("coordinate", "value"))
        list_lengths = checkpoint_table(
            postings.groupBy("list").count().filter("count > 1")
        )
        # Nothing downstream reuses this join's partitioning, so Spark can split skewed posting lists.
        shared_postings = postings.join(list_lengths.hint("merge"), "list").repartition(
            "number"
        )
        shortest_first = F.sort_array(
            F.collect_list(F.struct("count", "list", "coordinate"))
        )
        sorted_lists = shared_postings.groupBy("number").agg(
            shortest_first.alias("lists")
        )
        prefix_length = F.size("lists") - self.similarity.min_collisions + 1
        prefixes = sorted_lists.filter(prefix_length > 0).withColumn(
            "prefix", F.slice("lists", 1, prefix_length)
        )
        return prefixes.join(representatives, "number").select(
            "row_key",
            "prefix",
            F.expr("aggregate(prefix.count, 0L, (total, n) -> total + n)").alias(
                "centrality"
            ),
            (F.col("n_shingles") + self.similarity.coordinates).alias("weight"),
        )

    def _followers(self) -> DataFrame:
        """Return each set's leader and the number of slices needed for that leader's followers.

        The leader is found in two hops, each to the most central set in the current set's prefix
        lists. The second hop merges a large cluster even if no member appears in all of its lists.
        """
        rank = F.struct("centrality", "row_key").alias("rank")
        postings = self.prefixes.select(
            rank, "weight", F.explode("prefix.list").alias("list")
        )
        list_stats = postings.groupBy("list").agg(
            F.max("rank").alias("head"), F.count("*").alias("n")
        )
        head_lookup = LookupTable(list_stats.filter("n > 1").drop("n"), ["list"])
        by_set = head_lookup.join(postings).groupBy("rank.row_key", "weight")
        first_hop = checkpoint_table(by_set.agg(F.max("head")["row_key"].alias("best")))
        leader_lookup = LookupTable(
            first_hop.select("row_key", "best").toDF("best", "leader"), ["best"]
        )
        followers = leader_lookup.join(first_hop).drop("best")
        return LookupTable(
            followers.groupBy("leader").agg(self._slices()), ["leader"]
        ).join(followers)

    def _leader_tiles(self) -> DataFrame:
        """Build one tile per slice of followers, replicating their leader into each."""
        members = self.followers.select(
            "row_key", "leader", F.array(_row_slice_id()).alias("parts")
        )
        all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
        leaders = self.followers.select("leader", "slices").distinct()
        assignments = members.union(leaders.select("leader", "leader", all_slices))
        tile_rows = self._with_sets(assignments).withColumn("part", F.explode("parts"))
        return tile_rows.withColumns(
            {"tile": F.struct("leader", "part"), "side": F.lit(0)}
        )

    def _families(self, leader_edges: DataFrame) -> DataFrame:
        """Split each leader's followers into a `settled` and an unsettled block (`family`).

        A settled block needs no further internal comparisons: its members either all shared one
        tile or are all connected to the leader.
        """
        is_connected = (F.col("root") == F.col("tile.leader")).alias("connected")
        connectivity = leader_edges.select(
            "row_key", "tile.leader", is_connected
        ).distinct()
        is_settled = (F.col("connected") | (F.col("slices") == 1)).alias("settled")
        block_key = F.struct("slices", "leader", is_settled).alias("family")
        return self.followers.join(connectivity, ["row_key", "leader"]).select(
            "row_key", block_key
        )

    def _visits(self, blocks: DataFrame) -> DataFrame:
        """Return the candidates for each `host` block: probes (side -1) and its members (side 1).

        A set probes the larger blocks in its prefix lists, and its own block unless it is settled.
        A large block is therefore fetched once, however many small blocks are similar to it.
        """
        members = self.prefixes.join(blocks, "row_key")
        list_id = F.explode("prefix.list").alias("list")
        postings = checkpoint_table(
            members.select("row_key", "weight", "family", list_id)
        )
        blocks_by_list = postings.select(
            "list", F.col("family").alias("host")
        ).distinct()
        probe_condition = "host > family OR host = family AND NOT family.settled"
        probes = checkpoint_table(
            postings.join(blocks_by_list, "list").filter(probe_condition).drop("family")
        )
        probed_lists = probes.select("list", "host").distinct()
        targets = postings.withColumnRenamed("family", "host").join(
            probed_lists, probed_lists.columns, "semi"
        )
        candidates = probes.withColumn("side", F.lit(-1)).unionByName(
            targets.withColumn("side", F.lit(1))
        )
        return candidates.drop("list").distinct()

    def _worthwhile(self, candidates: DataFrame) -> DataFrame:
        """Prune candidates that cannot match from blocks with many slices on both sides."""
        side_sizes = candidates.groupBy("host", "side").agg(self._slices())
        block_sizes = side_sizes.groupBy("host").agg(F.min("slices").alias("slices"))
        large_blocks = LookupTable(
            block_sizes.filter(F.col("slices") > FEW_SLICES).select("host"), ["host"]
        )
        if large_blocks.table.isEmpty():
            return candidates
        small_block_rows = large_blocks.join(candidates, "left_anti").withColumn(
            "for_aloof", F.lit(False)
        )
        remaining = small_block_rows.unionByName(
            self._within_reach(large_blocks.join(candidates, "left_semi"))
        )
        return checkpoint_table(
            remaining.withColumn("host", F.struct("host", "for_aloof")).drop(
                "for_aloof"
            )
        )

    def _within_reach(self, candidates: DataFrame) -> DataFrame:
        """Filter candidates by a Jaccard upper bound based on both sides' unique shingle counts.

        A set is an outlier if it cannot match a set with as many unique shingles as itself. In any
        pair, one set has at least as many as the other, so two outliers never match. Outlier probes
        therefore go in a separate comparison group, `for_aloof`, which excludes outlier members.
        """
        n_shingles = F.col("weight") - self.similarity.coordinates
        n_unique = F.col("private")
        threshold = self.similarity.ratio

        def can_match(other_n_unique: Column) -> Column:
            return (n_shingles - n_unique) * threshold.denominator >= (
                n_shingles + other_n_unique
            ) * threshold.numerator

        is_outlier = ~can_match(n_unique)
        member_groups = F.array_distinct(F.array(F.lit(False), ~is_outlier))
        groups = F.when(F.col("side") < 0, F.array(is_outlier)).otherwise(member_groups)
        with_counts = candidates.join(
            self._private_shingles(candidates), "row_key", "left"
        )
        assignments = checkpoint_table(
            with_counts.fillna({"private": 0}).withColumn(
                "for_aloof", F.explode(groups)
            )
        )
        group_keys = ["host", "for_aloof", "side"]
        side_minimums = assignments.groupBy(*group_keys).agg(
            F.min("private").alias("fewest")
        )
        with_opposite_min = LookupTable(
            side_minimums.withColumn("side", -F.col("side")), group_keys
        ).join(assignments)
        return with_opposite_min.filter(can_match(F.col("fewest"))).drop(
            "private", "fewest"
        )

    def _private_shingles(self, candidates: DataFrame) -> DataFrame:
        """Count each row_key's shingles that occur in no other candidate set, as `private`."""
        candidate_sets = self.sets.join(
            candidates.select("row_key"), "row_key", "left_semi"
        )
        shingles = candidate_sets.select(
            "row_key.*", F.explode("shingles").alias("shingle")
        )
        key_aggs = (F.min(name).alias(name) for name in ("doc_id", "content"))
        unique_shingles = (
            shingles.groupBy("shingle")
            .agg(F.count("*").alias("n"), *key_aggs)
            .filter("n = 1")
        )
        key = F.struct("doc_id", "content").alias("row_key")
        return unique_shingles.groupBy(key).agg(F.count("*").alias("private"))

    def _visiting_tiles(self, candidates: DataFrame) -> DataFrame:
        """Build one tile for each (probe slice, member slice) pair of a `host` block."""
        group_keys = ["host", "side"]
        side_sizes = candidates.groupBy(*group_keys).agg(self._slices())
        opposite_sizes = side_sizes.select("host", -F.col("side"), "slices").toDF(
            *group_keys, "facing_slices"
        )
        tile_rows = self._with_sets(
            LookupTable(side_sizes.join(opposite_sizes, group_keys), group_keys).join(
                candidates
            )
        )
        tile_rows = tile_rows.withColumn(
            "part", F.explode(F.expr("sequence(0, facing_slices - 1)"))
        )
        slice_ids = F.array(_row_slice_id(), "part")
        probe_first_ids = F.when(F.col("side") < 0, slice_ids).otherwise(
            F.reverse(slice_ids)
        )
        return tile_rows.withColumn(
            "tile", F.struct("host", probe_first_ids.alias("parts"))
        )

    def _slices(self) -> Column:
        required_slices = F.ceil(F.sum("weight") / self.tile_values)
        return F.least(required_slices, F.count("*")).alias("slices")

    def _with_sets(self, assignments: DataFrame) -> DataFrame:
        coordinates = F.col("prefix.coordinate").alias("prefix")
        prefixes = self.prefixes.select("row_key", "centrality", coordinates)
        return assignments.join(prefixes, "row_key").join(
            self.sets.hint("merge"), "row_key"
        )

    def _link(self, tile_rows: DataFrame) -> DataFrame:
        """Return `root` for each tile and row_key: the most central connected row in that tile."""
        similarity = self.similarity
        min_collisions = self.similarity.min_collisions

        def find_tile_roots(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by(_CENTRALITY_SORT_KEYS)
            roots = tile["row_key"].take(link_tile(tile, similarity, min_collisions))
            return tile.select(["tile", "row_key"]).append_column("root", roots)

        required_columns = (
            "tile",
            "side",
            "row_key",
            "row_key.*",
            "centrality",
            "prefix",
            "signature",
        )
        tiles = tile_rows.select(*required_columns, "shingles")
        schema = tiles.select("tile", "row_key", F.col("row_key").alias("root")).schema
        return tiles.groupBy("tile").applyInArrow(find_tile_roots, schema)


def _row_slice_id() -> Column:
    return F.pmod(F.xxhash64("row_key"), "slices")
