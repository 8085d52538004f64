"""Jaccard similarity self-join on word n-grams: MinHash LSH generates candidates, and full n-gram sets verify them.

1. Exact duplicates are collapsed into one *node*, so they cost no more than a single text.
2. Band keys are shuffled without the texts. The smallest node in a bucket is its *anchor*, and buckets that share an
   anchor form a *neighbourhood*. A text is shuffled once per neighbourhood, not once per band or candidate pair.
3. A large neighbourhood is split into blocks, and each pair of blocks is a *tile* that fits in one task.
4. A tile verifies the pairs whose first matching band is in its neighbourhood, so each pair is checked exactly once.

Candidate pairs are never materialised as rows, and bucket sizes are not capped. Hot neighbourhoods are first pruned in
linear time. Texts that only share a template are proved dissimilar (the ``stranger`` column) and are not compared with
each other. When counting links, texts close to the neighbourhood's centre are verified as a *clique*, whose links are
counted without comparisons. When only the clusters are needed, each text is first compared with just the most
representative one, and texts connected this way are not compared with each other. In both cases the remaining texts
are still compared with all their candidates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from marquee.llm.batches import limit_arrow_batch_size
from marquee.llm.cliques import find_verified_cliques
from marquee.llm.components import connected_components
from marquee.llm.frames import (
    ROW_COLUMN,
    wrap_rows,
    allow_skew_join,
    text_digest,
    unwrap_rows,
)
from marquee.llm.minhash import BAND_NUMBER_MASK, Banding, shingle_set, compute_sketch
from marquee.llm.strangers import classify_by_overlap
from marquee.llm.tiles import link_summary, linked_pairs
from marquee.operators.skew import broadcast_if_small
from marquee.store.scratch import ScratchSpace, keep

_SUMMARY_SCHEMA = "node long, reached long, links long"
# Up to this many blocks, comparing all pairs is cheaper than an extra pruning pass.
_HOT_NEIGHBOURHOOD_BLOCKS = 8
_ALL_BANDS = -1
# Sentinel group id for provably dissimilar texts. Other groups use a node id, which is never negative.
_DISSIMILAR_GROUP = -1


def _entry() -> Column:
    """Build a null-safe document join key that distinguishes exact duplicates by id."""
    return struct("digest", "id").alias("entry")


def _routes(members: DataFrame) -> DataFrame:
    """Assign each node a ``block`` and a count of ``partners`` (blocks to compare with) per anchor.

    A node has at most one anchor per band. Two members are compared if either is ``active``, so active blocks are
    numbered first and only they are paired with every other block.
    """
    is_active = col("active")
    node_hash = xxhash64("node")

    def count_blocks(condition: Column) -> Column:
        return least(ceil(F.sum(when(condition, col("weight")))), count_if(condition))

    block_counts = members.groupBy("anchor").agg(
        count_blocks(is_active).alias("first"), count_blocks(~is_active).alias("rest")
    )
    active_blocks = col("first")
    inactive_blocks = col("rest")
    block = when(is_active, pmod(node_hash, active_blocks)).otherwise(
        active_blocks + pmod(node_hash, inactive_blocks)
    )
    num_partners = when(is_active, active_blocks + inactive_blocks).otherwise(
        active_blocks
    )
    route = struct(
        "anchor", "bands", block.alias("block"), num_partners.alias("partners")
    )
    joined = members.join(
        allow_skew_join(block_counts.filter(active_blocks > 0)), "anchor"
    )
    return joined.groupBy("node").agg(collect_list(route).alias("routes"))


def _find_hot_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return the ``anchor`` and number of ``blocks`` of each neighbourhood large enough to be worth pruning."""
    block_counts = members.groupBy("anchor").agg(
        least(F.sum("weight"), count("*")).alias("blocks")
    )
    return block_counts.filter(col("blocks") > _HOT_NEIGHBOURHOOD_BLOCKS)


def _prune_isolated_members(
    members: DataFrame, hot_neighbourhoods: DataFrame, overlap_labels: DataFrame
) -> DataFrame:
    """Add overlap labels and drop isolated members from hot neighbourhoods only, as they may have links elsewhere."""
    joined = members.join(broadcast_if_small(hot_neighbourhoods), "anchor", "left")
    joined = joined.join(broadcast_if_small(overlap_labels), "node", "left")
    return joined.filter(col("blocks").isNull() | ~col("loner"))


def _reanchor_on_hubs(members: DataFrame) -> DataFrame:
    """Re-anchor each hot neighbourhood on the member with the lowest ``private_share``. Only that hub is active."""
    hot_members = members.filter(col("blocks").isNotNull())
    hub = min_by("node", struct("private_share", "node")).alias("hub")
    hubs = hot_members.filter(~col("stranger")).groupBy("anchor").agg(hub)
    reanchored = (
        hot_members.join(allow_skew_join(hubs), "anchor")
        .select(col("hub").alias("anchor"), "node", "weight")
        .distinct()
    )
    return reanchored.withColumns(
        {"active": col("node") == col("anchor"), "bands": lit(_ALL_BANDS).cast("long")}
    )


def _deactivate_largest_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Mark the members of the largest group in each neighbourhood as inactive.

    ``groups`` maps each ``node`` to a ``group`` whose members need not be compared with each other. Provably dissimilar
    texts form one additional group.
    """
    labelled = members.join(broadcast_if_small(groups), "node", "left")
    labelled = labelled.withColumn(
        "group", coalesce("group", when(col("stranger"), _DISSIMILAR_GROUP))
    )
    group_sizes = labelled.dropna(subset="group").groupBy("anchor", "group").count()
    largest_groups = group_sizes.groupBy("anchor").agg(
        max_by("group", struct("count", "group")).alias("resting")
    )
    is_active = coalesce(col("group") != col("resting"), lit(True)).alias("active")
    return labelled.join(allow_skew_join(largest_groups), "anchor", "left").select(
        "anchor", "node", "weight", "bands", is_active
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and compared exactly. A text with fewer words has a single shingle, so it links
    only to texts with the same words. Empty and blank texts link to each other, and null texts link to nothing.
    Repeated rows are treated like any other exact duplicates. Rows with a null id are included, but null is never the
    id of a cluster that contains a non-null id. Other columns are ignored, and empty input produces empty results.

    Every link is verified on the full shingle sets. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability; LSH bands and rows are chosen to achieve this within
    ``max_hashes``. A block holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever limit is reached
    first. These two settings control task size and do not affect recall.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 288
    block_texts: int = 512
    block_shingles: int = 1 << 19

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return the id, ``class_id`` and ``n_links`` of every input row.

        ``class_id`` is the smallest id in the row's cluster, a connected component of the link graph. ``n_links``
        counts the other rows directly linked to this one, including exact duplicates.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            with limit_arrow_batch_size(documents.sparkSession):
                sketches = scratch.keep(self._sketches(documents))
            clusters = broadcast_if_small(
                self._grouped_texts(documents, sketches, scratch, self._counted_links)
            )
            return keep(
                sketches.join(clusters, "digest", "left").select(
                    col("id").alias(self.id_column),
                    coalesce("leader.id", "id").alias("class_id"),
                    coalesce("n_links", lit(0)).alias("n_links"),
                )
            )

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` once for each linked pair of distinct texts.

        Exact duplicates are represented by their smallest id. Unlike ``classes``, the output grows quadratically with
        the size of a group of near-duplicates.
        """
        id_type = documents.schema[self.id_column].dataType.simpleString()
        schema = f"left_id {id_type}, right_id {id_type}, similarity double"
        with ScratchSpace(documents.sparkSession) as scratch:
            with limit_arrow_batch_size(documents.sparkSession):
                nodes = scratch.keep(self._nodes(self._sketches(documents)))
            members = scratch.keep(self._neighbourhoods(nodes))
            matches = self._per_tile(
                documents, nodes, members, scratch, linked_pairs, schema
            )
            sorted_ids = sort_array(array("left_id", "right_id"))
            return keep(
                matches.select(
                    sorted_ids[0].alias("left_id"),
                    sorted_ids[1].alias("right_id"),
                    "similarity",
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the full row with the smallest id from each cluster. All rows with null text are retained."""
        with ScratchSpace(documents.sparkSession) as scratch:
            with limit_arrow_batch_size(documents.sparkSession):
                sketches = scratch.keep(self._sketches(documents))
            clusters = broadcast_if_small(
                self._grouped_texts(documents, sketches, scratch, self._spanning_links)
            )
            duplicate_keys = keep(
                sketches.join(clusters, "digest")
                .groupBy(_entry(), (_entry() == col("leader")).alias("leads"))
                .count()
                .filter(~col("leads") | (col("count") > 1))
                .drop("count")
            )
        keyed_rows = self._keyed(documents).select(ROW_COLUMN, _entry())
        deduplicated = keyed_rows.join(
            broadcast_if_small(duplicate_keys), "entry", "left_anti"
        ).select(ROW_COLUMN)
        repeated_canonical_keys = duplicate_keys.filter("leads")
        if not repeated_canonical_keys.isEmpty():
            tied_rows = keyed_rows.join(
                broadcast_if_small(repeated_canonical_keys), "entry", "left_semi"
            )
            canonical_rows = tied_rows.groupBy(col("entry.digest")).agg(
                min_by(ROW_COLUMN, to_json(ROW_COLUMN)).alias(ROW_COLUMN)
            )
            deduplicated = deduplicated.union(canonical_rows.select(ROW_COLUMN))
        return unwrap_rows(deduplicated)

    def _keyed(self, documents: DataFrame) -> DataFrame:
        text = col(self.text_column).cast("string")
        return wrap_rows(
            documents, id=col(self.id_column), text=text, digest=text_digest(text)
        )

    def _sketches(self, documents: DataFrame) -> DataFrame:
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)
        sketched = self._keyed(documents).withColumn(
            "sketch", compute_sketch(col("text"), self.shingle_words, banding)
        )
        return sketched.select("id", "digest", "sketch.*")

    @staticmethod
    def _nodes(sketches: DataFrame) -> DataFrame:
        """Return one node per distinct text, each in its own clique. Ids are non-deterministic until materialised."""
        by_text = sketches.filter(col("digest").isNotNull()).groupBy(
            "digest", "size", "keys"
        )
        distinct_texts = by_text.agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
        return distinct_texts.withColumn(
            "node", monotonically_increasing_id()
        ).withColumn("clique", col("node"))

    def _neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        """Return a row per anchor and member, with a bitmask of the bands where the member's bucket has that anchor."""
        weight = greatest(
            col("size") / self.block_shingles, lit(1 / self.block_texts)
        ).cast("float")
        band_keys = nodes.select(
            "node", weight.alias("weight"), explode("keys").alias("key")
        )
        buckets = band_keys.groupBy("key").agg(
            F.min("node").alias("anchor"), count("*").alias("members")
        )
        return (
            band_keys.join(
                allow_skew_join(buckets.filter("members > 1").drop("members")), "key"
            )
            .groupBy("anchor", "node", "weight")
            .agg(
                bit_or(expr(f"shiftleft(1L, int(key & {BAND_NUMBER_MASK}))")).alias(
                    "bands"
                )
            )
            .withColumn("active", lit(True))
        )

    def _with_shingles(self, documents: DataFrame, nodes: DataFrame) -> DataFrame:
        """Add the full ``shingles`` to a materialised table of nodes. Only one copy of each text is shuffled."""
        texts = (
            self._keyed(documents)
            .select(_entry(), "text")
            .join(broadcast_if_small(nodes.select("entry", "node")), "entry")
            .groupBy("node")
            .agg(first("text").alias("text"))
        )
        shingles = shingle_set(col("text"), self.shingle_words)
        return texts.join(nodes, "node").select(
            *nodes.columns, shingles.alias("shingles")
        )

    def _per_tile(
        self,
        documents: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        scratch: ScratchSpace,
        tile_func: Callable = link_summary,
        schema: str = _SUMMARY_SCHEMA,
    ) -> DataFrame:
        """Group the full shingle sets by tile and apply ``tile_func`` to each tile."""
        routed_nodes = nodes.select(_entry(), "node", "clique", "copies", "keys").join(
            _routes(members), "node"
        )
        threshold = self.threshold
        return (
            self._with_shingles(documents, scratch.keep(routed_nodes))
            .select(
                "node",
                "clique",
                "entry.id",
                "copies",
                "keys",
                "shingles",
                inline("routes"),
            )
            .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .groupBy("anchor", "low", "high")
            .applyInArrow(lambda tile: tile_func(tile, threshold), schema)
        )

    def _all_links(
        self,
        documents: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        return scratch.keep(self._per_tile(documents, nodes, members, scratch))

    def _crowd(
        self,
        documents: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        hot_neighbourhoods: DataFrame,
        scratch: ScratchSpace,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the texts in ``hot_neighbourhoods``, and ``members`` with isolated members pruned.

        Each text appears once, assigned to its largest neighbourhood.
        """
        largest_neighbourhood = F.max(struct("blocks", "anchor")).alias("home")
        assignments = (
            members.join(hot_neighbourhoods, "anchor")
            .groupBy("node")
            .agg(largest_neighbourhood)
            .select("node", "home.*")
        )
        hot_nodes = scratch.keep(
            nodes.select(_entry(), "node", "copies").join(assignments, "node")
        )
        hot_texts = scratch.keep(self._with_shingles(documents, hot_nodes))
        return hot_texts, _prune_isolated_members(
            members,
            hot_neighbourhoods,
            scratch.keep(classify_by_overlap(hot_texts, self.threshold)),
        )

    def _counted_links(
        self,
        documents: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Summarise all links, counting those within a clique directly and finding the rest by pairwise comparison."""
        hot_neighbourhoods = scratch.keep(_find_hot_neighbourhoods(members))
        if hot_neighbourhoods.isEmpty():
            return self._all_links(documents, nodes, members, scratch)
        hot_texts, members = self._crowd(
            documents, nodes, members, hot_neighbourhoods, scratch
        )
        clique_links = find_verified_cliques(hot_texts, self.threshold, scratch)
        cliques = clique_links.select("node", "clique")
        nodes = (
            nodes.drop("clique")
            .join(cliques, "node", "left")
            .withColumn("clique", coalesce("clique", "node"))
        )
        remaining_members = scratch.keep(
            _deactivate_largest_groups(members, cliques.toDF("node", "group"))
        )
        pairwise_links = self._all_links(documents, nodes, remaining_members, scratch)
        return pairwise_links.unionByName(
            clique_links.withColumnRenamed("clique", "reached")
        )

    def _spanning_links(
        self,
        documents: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return enough links to preserve the full graph's connected components, but not its link counts."""
        hot_neighbourhoods = scratch.keep(_find_hot_neighbourhoods(members))
        if hot_neighbourhoods.isEmpty():
            return self._all_links(documents, nodes, members, scratch)
        _, members = self._crowd(documents, nodes, members, hot_neighbourhoods, scratch)
        hub_links = self._all_links(
            documents, nodes, scratch.keep(_reanchor_on_hubs(members)), scratch
        )
        hub_components = connected_components(hub_links, "node", "reached")
        remaining_members = scratch.keep(
            _deactivate_largest_groups(members, hub_components.toDF("node", "group"))
        )
        return hub_links.union(
            self._all_links(documents, nodes, remaining_members, scratch)
        )

    def _grouped_texts(
        self,
        documents: DataFrame,
        sketches: DataFrame,
        scratch: ScratchSpace,
        links: Callable,
    ) -> DataFrame:
        """Return ``digest``, ``leader`` and ``n_links`` for every text with an exact duplicate or a link.

        ``leader`` is the join key of the cluster's canonical document.
        """
        nodes = scratch.keep(self._nodes(sketches))
        summaries = links(
            documents, nodes, scratch.keep(self._neighbourhoods(nodes)), scratch
        )
        linked_texts = scratch.keep(
            nodes.join(
                summaries.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
            .filter("n_links > 0")
            .join(connected_components(summaries, "node", "reached"), "node", "left")
            .select(
                "digest",
                "id",
                "n_links",
                coalesce("component", "node").alias("component"),
            )
        )
        canonical_key = min_by(
            _entry(), struct(col("id").isNull(), "id", "digest")
        ).alias("leader")
        clusters = linked_texts.join(
            allow_skew_join(linked_texts.groupBy("component").agg(canonical_key)),
            "component",
        )
        return scratch.keep(clusters.select("digest", "leader", "n_links"))
