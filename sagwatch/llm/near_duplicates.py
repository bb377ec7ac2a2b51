"""Near-duplicate document grouping using an inverted-index join on MinHash signature coordinates.

Identical shingle sets are first deduplicated into one node. Each node is indexed by its (coordinate, value) pairs.
With prefix filtering, two nodes that agree on enough coordinates must share one of their few shortest posting
lists. Lists with the same minimum node form a candidate group (the ``circle`` column). A task self-joins each
group, counting collisions and verifying each edge against the full shingle sets. Candidate pairs are never
materialised as rows; only edges that merge two components are emitted.

A group too large for one task is hash-partitioned into blocks twice, with different salts, which is enough to
connect a near-duplicate cluster of any size. Only members left outside the group's largest component are then
compared with all other blocks. When there are many such members, as with pages built from one template, pairs
in which both members have many unique shingles are pruned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.llm.batches import make_text_udf
from sagwatch.llm.corpus import (
    unique_column_name,
    row_key,
    prefilter_by_bitmap,
    sanitized_text,
)
from sagwatch.llm.minhash import MinHashSimilarity
from sagwatch.operators.components import contract_to_stars, connected_components
from sagwatch.operators.joins import salted_join
from sagwatch.session import get_shuffle_partitions
from sagwatch.sources.scratch import staged

# Target block size in shingles. Each member also adds a fixed overhead, which bounds the number of pairs per block.
BLOCK_SHINGLES = 200_000
_WEIGHT = "n_shingles + 250"

# Up to this many blocks of unresolved members, direct comparison is cheaper than counting shingles to prune pairs.
FEW_BLOCKS = 2

# Bit flags of the ``kind`` column. Members that share a flag need no comparison: both are in their group's largest
# component, or both have too many unique shingles. A member with neither flag is unresolved.
_IN_CORE, _DISTINCTIVE = 1, 2
_KINDS = 4


def near_duplicate_groups(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row, dropping other columns.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is true if that is
    the row's own id. Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle
    counts as one shingle; a null or blank text has none and matches nothing. Rows are matched on text alone,
    even if they share an id. A row with a null id is kept only if every id in its group is null.
    """
    groups = _assign_groups(docs, similarity).selectExpr(
        "key.doc_id", "n_shingles", "first.doc_id AS component_id"
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the smallest id and retaining all columns."""
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_copy")
    canonical_keys = (
        _assign_groups(docs, similarity)
        .filter("key = first")
        .select(F.col("key").alias(key_col))
    )
    canonical_docs = docs.withColumn(key_col, row_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    tiebreakers = [
        F.col(f"`{name.replace('`', '``')}`").cast("string")
        for name in docs.columns
        if name != "text"
    ]
    ranked = canonical_docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(*tiebreakers)),
    )
    return ranked.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def _assign_groups(docs: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, plus the key of its group's canonical row as ``first``."""
    sketch_schema = "struct<n_shingles: long, digest: binary, signature: array<int>>"
    sketch_udf = make_text_udf(docs.sparkSession, similarity.sketch, sketch_schema)
    sketches = docs.select(
        row_key().alias("key"), sketch_udf(sanitized_text()).alias("sketch")
    )
    rows = staged(
        sketches.selectExpr("key", "sketch.*", "monotonically_increasing_id() AS row")
    )
    min_key = F.expr("min(struct(key.doc_id IS NULL, key)).key")
    nodes = staged(
        rows.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row").alias("node"),
            min_key.alias("key"),
            F.any_value("signature").alias("signature"),
        )
    )
    components = _find_components(docs, nodes, similarity)
    linked_nodes = nodes.select("node", "digest", "key").join(components, "node")
    canonical_by_component = linked_nodes.groupBy("component").agg(
        min_key.alias("first")
    )
    canonical_by_node = salted_join(
        components, canonical_by_component, ["component"], "inner", "node"
    )
    canonical_by_digest = nodes.join(canonical_by_node, "node", "left").selectExpr(
        "digest", "coalesce(first, key) AS first"
    )
    grouped = salted_join(
        rows.drop("signature"), canonical_by_digest, ["digest"], "left", "row"
    )
    return grouped.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one edge."""
    candidate_groups = staged(_build_candidate_groups(nodes, similarity))
    candidate_nodes = staged(
        nodes.select("node", "key", "n_shingles").join(
            candidate_groups, "node", "left_semi"
        )
    )
    texts = prefilter_by_bitmap(
        docs.select(row_key().alias("key"), sanitized_text().alias("text")),
        candidate_nodes,
        "xxhash64(key)",
    )
    texts = staged(
        texts.dropDuplicates(["key"])
        .join(candidate_nodes, "key")
        .select("node", "text")
    )
    # Force a sort-merge join: near-duplicates compress so well that Spark's file-size estimate could trigger a broadcast.
    texts = texts.hint("merge")

    def find_edges(assignments: DataFrame) -> DataFrame:
        members = assignments.join(texts, "node").selectExpr("*", "inline(seats)")
        blocks = members.select(
            "block", "node", "component", "coordinates", "posts", "probes", "text"
        )
        blocks = blocks.repartition(get_shuffle_partitions(docs.sparkSession), "block")
        sorted_blocks = blocks.sortWithinPartitions("block", F.desc("posts"), "node")
        return staged(
            sorted_blocks.mapInArrow(
                lambda batches: similarity.link_blocks(batches), "node long, other long"
            )
        )

    members = candidate_groups.join(candidate_nodes.drop("key"), "node")
    group_sizes = members.groupBy("circle").agg(
        F.count("*").alias("members"), F.expr(f"{_block_count_sql('true')} AS blocks")
    )
    members = staged(
        salted_join(
            members, group_sizes.filter("members > 1"), ["circle"], "inner", "node"
        )
    )
    initial_edges = find_edges(_assign_blocks_twice(members))
    components = connected_components(contract_to_stars(initial_edges))
    oversized_groups = members.filter("blocks > 1")
    if oversized_groups.isEmpty():
        return components
    classified = staged(
        _with_block_counts(
            _with_component_and_kind(oversized_groups, components)
        ).filter("blocks[0] > 0")
    )
    is_templated = F.col("blocks")[0] > FEW_BLOCKS
    if not classified.filter(is_templated).isEmpty():
        refined = _with_block_counts(
            _flag_distinctive_members(
                classified.filter(is_templated), texts, similarity
            )
        )
        classified = classified.filter(~is_templated).unionByName(refined)
    extra_edges = find_edges(_across_kinds(classified))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(contract_to_stars(initial_edges.union(extra_edges)))
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return ``node``, its group id ``circle`` and the prefix ``coordinates`` whose posting lists are in that group."""
    postings = nodes.selectExpr("node", "posexplode(signature)")
    postings = postings.selectExpr(
        "node", f"bigint(col) * {similarity.coordinates} + pos AS token"
    )
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min("node").alias("circle")
    )
    # Singleton posting lists sort first but yield no candidates, so skip them and take the prefix by trimming the tail.
    return (
        salted_join(
            postings, token_stats.filter("length > 1"), ["token"], "inner", "node"
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "token", "circle"))).alias(
                "lists"
            )
        )
        .selectExpr(
            "node",
            f"inline(slice(lists, 1, greatest(size(lists) - {similarity.min_matches - 1}, 0)))",
        )
        .groupBy("node", "circle")
        .agg(
            F.expr(
                f"collect_list(int(pmod(token, {similarity.coordinates}))) AS coordinates"
            )
        )
    )


def _block_count_sql(condition: str) -> str:
    """Return SQL for the number of blocks needed by the members that satisfy ``condition``."""
    return f"int(ceil(sum(if({condition}, least({_WEIGHT}, {BLOCK_SHINGLES // 8}), 0)) / {BLOCK_SHINGLES}))"


def _block_assignment_sql(own: str, other: str) -> str:
    """Return SQL assigning a member to a block pair. The lower block is the build side, the higher the probe side."""
    block_pair = f"struct(circle, least({own}, {other}) AS low, greatest({own}, {other}) AS high)"
    return f"struct({block_pair} AS block, {own} <= {other} AS posts, {own} >= {other} AS probes)"


def _assign_blocks_twice(members: DataFrame) -> DataFrame:
    block_id = "deal * blocks + pmod(hash(node, circle, deal), blocks)"
    assignments = f"transform(sequence(0, int(blocks > 1)), deal -> {_block_assignment_sql(block_id, block_id)})"
    return members.selectExpr(
        "node", "node AS component", "coordinates", f"{assignments} AS seats"
    )


def _with_component_and_kind(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's ``component`` and ``kind``."""
    members = staged(
        members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_sizes = members.groupBy("circle", "component").count()
    largest_components = component_sizes.groupBy("circle").agg(
        F.expr("max(struct(count, component)).component AS core")
    )
    kind = F.expr(f"if(component = core, {_IN_CORE}, 0)")
    return staged(
        salted_join(members, largest_components, ["circle"], "inner", "node")
        .withColumn("kind", kind)
        .drop("core")
    )


def _flag_distinctive_members(
    members: DataFrame, texts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Flag members with many unique shingles, and drop those that cannot reach the similarity threshold.

    Unique shingles count towards a pair's union but never its intersection, so the Jaccard threshold gives each
    member a limited budget of them. Two members that each use more than half of their budget cannot match.
    """
    shingles_udf = make_text_udf(
        members.sparkSession, similarity.shingle_lists, "array<long>"
    )
    node_shingles = texts.join(members, "node", "left_semi").select(
        "node", F.explode_outer(shingles_udf("text")).alias("shingle")
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    cost = similarity.percent * F.col("own")
    budget = (100 - similarity.percent) * (F.col("n_shingles") - F.col("own"))
    kind = F.col("kind") + F.when(2 * cost > budget, _DISTINCTIVE).otherwise(0)
    with_counts = members.join(unique_counts, "node", "left").fillna(0, "own")
    return staged(
        with_counts.filter(cost <= budget).withColumn("kind", kind).drop("own")
    )


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Set ``blocks`` to the block counts of the member's candidate group, indexed by ``kind``."""
    block_counts = F.array(
        *(F.expr(_block_count_sql(f"kind = {kind}")) for kind in range(_KINDS))
    ).alias("blocks")
    return salted_join(
        members.drop("blocks"),
        members.groupBy("circle").agg(block_counts),
        ["circle"],
        "inner",
        "node",
    )


def _across_kinds(members: DataFrame) -> DataFrame:
    """Assign block pairs so that each member is compared with all in its group that share no ``kind`` flag with it."""
    block_id = f"pmod(hash(node), blocks[kind]) * {_KINDS} + kind"
    other_block_ids = f"""flatten(transform(blocks, (n, its_kind) ->
        if(n > 0 AND (kind & its_kind) = 0, sequence(its_kind, n * {_KINDS} - 1, {_KINDS}), array())))"""
    assignments = f"transform({other_block_ids}, other -> {_block_assignment_sql(block_id, 'other')})"
    return members.selectExpr(
        "node", "component", "coordinates", f"{assignments} AS seats"
    )
