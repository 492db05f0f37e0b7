"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Deduplicate texts with identical shingle sets, using the minimum id as the representative.
2. Assign sets to cells by prefix filtering, so that every similar pair shares a cell. Similar sets share
   many prefix tokens, and the cell is keyed by the minimum id among the sets with the rarest of them.
   A set that shares only a few tokens is pruned. Sets that still depend on a frequent token get a second
   prefix, ordered by exact token frequency.
3. Prune nearly all pairs with an R-tree over each cell's count vectors. This shuffles vectors, not texts.
4. Co-locate the texts of the remaining candidate pairs and verify their exact similarity.

No task processes more than two blocks of a cluster, regardless of cluster size.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardcast.functions.draws import hash_uniform
from wardcast.llm import shingle_sets
from wardcast.llm.components import connected_components
from wardcast.llm.shingle_sets import JaccardSimilarity, Sketcher
from wardcast.llm.tables import read_documents, with_join_hint
from wardcast.llm.texts import map_texts, to_valid_utf8
from wardcast.operators.joins import skew_aware_left_join
from wardcast.operators.relational import union_all
from wardcast.sources.scratch import ScratchDir, keep

# A member's weight is its size in bytes plus a fixed overhead, which caps a block at 4,096 members.
BLOCK_WEIGHT = 4 << 20
_MEMBER_WEIGHT = 1024

# A token is frequent if the sets containing it would fill more than this fraction of a block.
_FREQUENT_SHARE = 1 / 16

# Approximate sample size for estimating the token order. The order affects performance, never the result.
ORDER_SAMPLE_DOCUMENTS = 10_000
MAX_COMMON_TOKENS = 500_000

# Postings take more shuffle space than their texts, so large inputs run in batches that each free their disk space.
POSTINGS_PER_PART = 10_000_000
_MAX_PARTS = 8


def duplicate_classes(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_weight: int = BLOCK_WEIGHT,
    order_sample: int = ORDER_SAMPLE_DOCUMENTS,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's integer ``doc_id``, the ``n_shingles`` of its ``text``, and its duplicate class ids.

    ``representative_id`` is the minimum id with an identical shingle set, and ``component_id`` is the
    minimum id in the connected component of the similarity graph. A null or blank text forms a singleton
    class. A row with a null id has no links and gets null class ids. Rows that share an id are treated as
    copies of one row, and each appears in the output.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to a row, including exact
    duplicates. This materializes no pairs, but requires comparing all pairs of distinct near-duplicates.
    """
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        similarity_join = _SimilarityJoin(
            docs, similarity, block_weight, order_sample, scratch
        )
        classes = similarity_join.sets.select("digest", "id", "n_copies").join(
            similarity_join.components(), "id", "left"
        )
        doc_id = col("doc_id")
        digest = when(col("n_shingles") > 0, col("digest"))
        doc_digests = similarity_join.identities.select(
            "doc_id", "n_shingles", digest.alias("digest")
        )
        output_cols = [
            when(doc_id.isNotNull(), coalesce("parent", "id", doc_id)).alias(
                "component_id"
            ),
            when(doc_id.isNotNull(), coalesce("id", doc_id)).alias("representative_id"),
        ]
        if count_links:
            classes = classes.join(similarity_join.partner_counts(), "id", "left")
            n_links = when(
                doc_id.isNotNull(), col("n_copies") - 1 + zeroifnull("n_partners")
            )
            output_cols.append(zeroifnull(n_links).alias("n_links"))
        result = skew_aware_left_join(
            doc_digests, classes, ["digest"], "n_copies"
        ).select("doc_id", "n_shingles", *output_cols)
        return keep(result, "duplicate-classes")


def similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_weight: int = BLOCK_WEIGHT,
    order_sample: int = ORDER_SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return all similar pairs of distinct sets, as representative ids ``left_id`` < ``right_id`` and ``similarity``.

    A group of n near-duplicates yields up to n² / 2 pairs. For deduplication, ``duplicate_classes`` is sufficient.
    """
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        return keep(
            _SimilarityJoin(
                docs, similarity, block_weight, order_sample, scratch
            ).pairs(),
            "similar-pairs",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row with the minimum id per ``duplicate_classes`` component, plus all null-id rows, unmodified."""
    classes = duplicate_classes(docs, similarity)
    rows = docs.select("doc_id", struct("*").alias("row"))
    duplicate_ids = keep(
        classes.filter("component_id != doc_id").select("doc_id"), "dropped-duplicates"
    )
    deduplicated = rows.join(with_join_hint(duplicate_ids), "doc_id", "left_anti")
    if (
        not classes.filter("component_id = doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        deduplicated = (
            deduplicated.filter("doc_id IS NOT NULL")
            .dropDuplicates(["doc_id"])
            .union(rows.filter("doc_id IS NULL"))
        )
    return deduplicated.select("row.*")


class _SimilarityJoin:
    """Materializes the join's stages up to ``members``, the candidate texts keyed by ``cluster``."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity,
        block_weight: int,
        order_sample: int,
        scratch: ScratchDir,
    ):
        self._similarity = similarity
        self._block_weight = block_weight
        self._scratch = scratch
        docs = docs.select(col("doc_id").cast("long"), "text")
        sketcher = Sketcher(
            similarity, _find_frequent_tokens(docs, similarity, order_sample)
        )
        identity = map_texts("text", similarity.identities, shingle_sets.IDENTITY_TYPE)
        self.identities = scratch.store(
            docs.select("doc_id", identity.alias("set")).select("doc_id", "set.*")
        )
        sketch = map_texts("text", sketcher, shingle_sets.SKETCH_TYPE)
        self.sets = scratch.store(
            docs.filter("doc_id IS NOT NULL")
            .select("doc_id", sketch.alias("sketch"))
            .select("doc_id", "sketch.*")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("id"),
                count("*").alias("n_copies"),
                *[first(name).alias(name) for name in ("point", "prefix", "n_sure")],
            )
            .withColumn("n_prefix", size("prefix"))
        ).filter("n_prefix > 0")
        self._texts = docs.select(
            col("doc_id").alias("id"), to_valid_utf8("text").alias("text")
        )
        clusters = with_join_hint(scratch.store(self._clusters()))
        members = clusters.join(self._texts, "id").dropDuplicates(["id", "cluster"])
        self.members = scratch.store(
            members.withColumn(
                "weight", octet_length("text").cast("long") + _MEMBER_WEIGHT
            )
        )

    def components(self) -> DataFrame:
        """Map each linked representative to the minimum id in its connected component.

        Large clusters are first hash-partitioned into blocks with two different salts, which connects
        most of a near-duplicate group at linear cost. Members still outside the cluster's largest
        component are then compared against every block.
        """
        large_clusters = self._scratch.store(
            self._cluster_sizes(self.members).filter("n_blocks > 1")
        )
        members = skew_aware_left_join(self.members, large_clusters, ["cluster"], "n")
        n_blocks = coalesce("n_blocks", lit(1))
        salted = members.withColumn(
            "deal", explode(sequence(lit(1), least(n_blocks, lit(2))))
        )
        tile = xxhash64("cluster", "deal", pmod(xxhash64("deal", "id"), n_blocks))
        tiles = salted.withColumns(
            {"tile": tile, "label": col("id"), "side": col("id")}
        )
        components = connected_components(self._connect(tiles), self._scratch)
        if large_clusters.isEmpty():
            return components

        labelled = members.filter("n_blocks > 1").join(components, "id", "left")
        labelled = self._scratch.store(
            labelled.select(
                *self.members.columns, coalesce("parent", "id").alias("label")
            )
        )
        new_edges = self._scratch.store(
            self._connect(self._tiles_around_cores(labelled))
        )
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges), self._scratch)
        )

    def pairs(self) -> DataFrame:
        list_pairs = partial(shingle_sets.list_pairs, similarity=self._similarity)
        return self._all_tiles().mapInArrow(list_pairs, shingle_sets.PAIR_SCHEMA)

    def partner_counts(self) -> DataFrame:
        """Count, for each linked representative, the similar rows that have a different shingle set."""
        count_partners = partial(
            shingle_sets.count_partners, similarity=self._similarity
        )
        tile_counts = self._all_tiles().mapInArrow(
            count_partners, "id long, n_partners long"
        )
        return self._scratch.store(
            tile_counts.groupBy("id").agg(F.sum("n_partners").alias("n_partners"))
        )

    def _all_tiles(self) -> DataFrame:
        """Build a tile for every pair of blocks in each cluster.

        Two sets can share several clusters, so each row lists its ``earlier`` clusters to deduplicate pairs.
        """
        clusters = self.members.groupBy("id").agg(
            collect_list("cluster").alias("clusters")
        )
        clusters_by_set = self._scratch.store(
            clusters.join(self.sets.select("id", "n_copies"), "id")
        )
        earlier_clusters = F.filter(
            "clusters", lambda cluster: cluster < col("cluster")
        )
        members = (
            self.members.join(clusters_by_set, "id")
            .withColumn("earlier", earlier_clusters)
            .drop("clusters")
        )
        members = skew_aware_left_join(
            members,
            self._scratch.store(self._cluster_sizes(self.members)),
            ["cluster"],
            "n",
        )
        tiles = _replicate_to_tiles(
            members, _block_id(col("n_blocks")), col("n_blocks")
        )
        return _partition_by_tile(tiles, "id", "side", "text", "n_copies", "earlier")

    def _cells(self) -> DataFrame:
        """Assign sets to cells as (``tile``, ``id``) rows. Sets sharing only frequent tokens use a second prefix."""
        is_frequent = col("n") * _MEMBER_WEIGHT > _FREQUENT_SHARE * self._block_weight
        postings = self._without_commonest(self._shared_postings(self.sets))
        cells = self._scratch.store(
            postings.select(
                when(~is_frequent, col("tile")).alias("tile"), "id"
            ).distinct()
        )
        unassigned_ids = cells.filter("tile IS NULL").select("id")
        if unassigned_ids.isEmpty():
            return cells
        fallback_cells = self._shared_postings(
            self._rarest_prefixes(self._scratch.store(unassigned_ids))
        ).select("tile", "id")
        return self._scratch.store(cells.dropna().union(fallback_cells).distinct())

    def _shared_postings(self, prefixes: DataFrame) -> DataFrame:
        """Return a row per ``id`` and token found in ``n`` > 1 prefixes, with the token's minimum id as ``tile``."""
        n_postings = prefixes.agg(F.sum("n_prefix")).first()[0] or 1
        n_batches = min(math.ceil(n_postings / POSTINGS_PER_PART), _MAX_PARTS)
        batches = []
        postings = prefixes.select("id", explode("prefix").alias("token"))
        for batch_index in range(n_batches):
            batch = postings.filter(pmod("token", lit(n_batches)) == batch_index)
            shared_tokens = (
                batch.groupBy("token")
                .agg(F.min("id").alias("tile"), count("*").alias("n"))
                .filter("n > 1")
            )
            with ScratchDir(prefixes.sparkSession, "shared-tokens") as batch_scratch:
                matched = skew_aware_left_join(
                    batch, batch_scratch.store(shared_tokens), ["token"], "n"
                ).filter("n > 1")
                batches.append(self._scratch.store(matched.drop("token")))
        return union_all(*batches)

    def _without_commonest(self, postings: DataFrame) -> DataFrame:
        """Drop the postings of each set's ``n_sure`` - 1 most frequent shared tokens.

        If two sets share ``n_sure`` tokens, the rarest of them survives in both. This keeps boilerplate
        phrases, which more texts share as the corpus grows, from assigning sets to cells.
        """
        frequency_window = Window.partitionBy("id").orderBy(desc("n"), "tile")
        return (
            postings.groupBy("id", "n", "tile")
            .count()
            .join(self.sets.groupBy("id").agg(F.min("n_sure").alias("n_sure")), "id")
            .withColumn("place", F.sum("count").over(frequency_window))
            .filter("place >= n_sure")
        )

    def _rarest_prefixes(self, ids: DataFrame) -> DataFrame:
        """Recompute prefixes for the given sets, ordering tokens by their exact frequency among those sets."""
        texts = self._texts.join(with_join_hint(ids), "id", "left_semi").dropDuplicates(
            ["id"]
        )
        tokens = self._scratch.store(
            texts.select("id", _explode_tokens(self._similarity))
        )
        frequencies = self._scratch.store(
            tokens.groupBy("token").count().filter("count > 1")
        )
        tokens_by_frequency = sort_array(collect_list(struct("count", "token")))[
            "token"
        ]
        threshold = self._similarity.fraction
        max_unmatched = expr(
            f"count(*) * {threshold.denominator - threshold.numerator} DIV {threshold.denominator}"
        )
        prefix = F.slice(tokens_by_frequency, 1, max_unmatched.cast("int") + 1).alias(
            "prefix"
        )
        prefixes = (
            skew_aware_left_join(tokens, frequencies, ["token"], "count")
            .groupBy("id")
            .agg(prefix)
        )
        return self._scratch.store(prefixes.withColumn("n_prefix", size("prefix")))

    def _clusters(self) -> DataFrame:
        """Prune each cell by its count vectors. Cells too large for one task pass through and are pruned in blocks."""
        cells = self._cells()
        oversized_cells = (
            cells.groupBy("tile")
            .count()
            .filter(col("count") * _MEMBER_WEIGHT > self._block_weight)
        )
        cells = skew_aware_left_join(
            cells, self._scratch.store(oversized_cells), ["tile"], "count"
        )
        points = (
            cells.filter("count IS NULL")
            .join(self.sets, "id")
            .withColumn("weight", lit(_MEMBER_WEIGHT))
        )
        screen_cells = partial(shingle_sets.screen_cells, similarity=self._similarity)
        candidates = _partition_by_tile(points, "id", "point").mapInArrow(
            screen_cells, "cluster long, id long"
        )
        return candidates.union(
            cells.filter("count IS NOT NULL").select("tile", "id")
        ).distinct()

    def _cluster_sizes(self, members: DataFrame) -> DataFrame:
        n_members = count("*")
        return members.groupBy("cluster").agg(
            n_members.alias("n"),
            self._n_blocks(n_members, F.sum("weight")).alias("n_blocks"),
        )

    def _n_blocks(self, n_members: Column, weight: Column) -> Column:
        return least(n_members, ceil(weight / self._block_weight))

    def _tiles_around_cores(self, members: DataFrame) -> DataFrame:
        """Pair all blocks of a cluster, skipping pairs within its core (largest component), which is already connected."""
        component_sizes = members.groupBy("cluster", "label").agg(
            count("*").alias("n"), F.sum("weight").alias("weight")
        )
        largest_component = F.max(struct("weight", "n", "label")).alias("core")
        clusters = component_sizes.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.sum("weight").alias("weight"), largest_component
        )
        core = col("core")
        block_counts = clusters.select(
            "cluster",
            "n",
            core["label"].alias("core_label"),
            self._n_blocks(core["n"], core["weight"]).alias("n_core"),
            self._n_blocks(col("n") - core["n"], col("weight") - core["weight"]).alias(
                "n_rest"
            ),
        )
        in_core = col("label") == col("core_label")
        n_core = col("n_core")
        n_rest = col("n_rest")
        return _replicate_to_tiles(
            skew_aware_left_join(
                members, self._scratch.store(block_counts), ["cluster"], "n"
            ).filter(n_rest > 0),
            block=when(in_core, n_rest + _block_id(n_core)).otherwise(
                _block_id(n_rest)
            ),
            n_partners=when(in_core, n_rest).otherwise(n_rest + n_core),
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        connect_tiles = partial(shingle_sets.connect_tiles, similarity=self._similarity)
        return _partition_by_tile(tiles, "label", "side", "text").mapInArrow(
            connect_tiles, "id long, parent long"
        )


def _find_frequent_tokens(
    docs: DataFrame, similarity: JaccardSimilarity, sample_size: int
) -> np.ndarray:
    """Return the shingles that occur more than once in a sample, in ascending order of frequency."""
    sample = docs.filter(
        hash_uniform(["doc_id"], "token order", 0) * docs.count() < sample_size
    )
    token_counts = (
        sample.select(_explode_tokens(similarity))
        .groupBy("token")
        .agg(count("token").alias("n"))
        .filter("n > 1")
    )
    top_tokens = (
        token_counts.orderBy(desc("n"), "token")
        .limit(MAX_COMMON_TOKENS)
        .select("token")
        .toArrow()
    )
    return top_tokens["token"].to_numpy()[::-1].view(np.uint64)


def _explode_tokens(similarity: JaccardSimilarity) -> Column:
    return explode_outer(
        map_texts("text", similarity.token_lists, "array<long>")
    ).alias("token")


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("id"), n_blocks)


def _replicate_to_tiles(
    members: DataFrame, block: Column, n_partners: Column
) -> DataFrame:
    """Replicate each member to every tile that pairs its block with a block numbered below ``n_partners``."""
    replicated = members.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    tile = xxhash64("cluster", least("block", "partner"), greatest("block", "partner"))
    side = when(col("block") == col("partner"), col("id")).otherwise(col("block"))
    return replicated.withColumns({"tile": tile, "side": side})


def _partition_by_tile(members: DataFrame, *columns: str) -> DataFrame:
    return (
        members.select("tile", "weight", *columns)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return duplicate_classes(
        read_documents(spark, data_dir),
        JaccardSimilarity(shingle_words=4, threshold=0.85),
    )
