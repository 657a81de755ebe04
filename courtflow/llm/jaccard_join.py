"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Every shingle set is a query. Its overlap with a group's union is an upper bound on its overlap with each
member, so groups whose bound is below the threshold are pruned. The matrix is sparse, so prefix filtering
compares a query only with groups that share one of its rarest shingles, as every similar pair must.

Texts are ASCII-lowercased and split on ASCII whitespace, and their distinct shingles are compared by
64-bit hash. A text with too few words yields one shingle. A null or blank text matches nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.components import connected_components
from courtflow.algorithms.joins import join_summary
from courtflow.llm.corpus import keep_and_deduplicate
from courtflow.llm.token_groups import Similarity, TokenGroups, build_token_groups
from courtflow.llm.workspace import Workspace
from courtflow.sources.scratch import materialize


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), group_size: int = 32
) -> DataFrame:
    """Find the connected components of the similarity graph without enumerating all similar pairs.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component, including the row's own), ``component_size``, ``kept`` and ``row_key``. Exactly one row per
    component is kept, and its id is ``component_id``. Rows that share an id are separate documents, and
    ``component_id`` is null only if every id in the component is null.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        matrix = build_token_groups(docs, similarity, group_size, workspace)
        # The first pass is linear and merges most of a large near-duplicate cluster. The second is
        # exhaustive, but only compares sets that are still in different components.
        for find_candidates in (_central_candidate_groups, _all_candidate_groups):
            edges = _verify_candidates(
                find_candidates(_prefix_shingles(matrix.members, similarity)),
                matrix,
                similarity,
            )
            matrix = _merge_components(matrix, edges, workspace)

        rows = matrix.documents.select(
            "row_key.doc_id", "row_key", "row_id", "size", "label"
        )
        components = rows.groupBy("label").agg(
            F.min("doc_id").alias("component_id"),
            F.count("*").alias("component_size"),
            F.min_by("row_id", F.struct(F.isnull("doc_id"), "row_key", "row_id")).alias(
                "kept_row"
            ),
        )
        return materialize(
            join_summary(rows, components, "label").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "component_id",
                "component_size",
                (F.col("row_id") == F.col("kept_row")).alias("kept"),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the kept row of each :func:`cluster_near_duplicates` component, with all its columns."""
    return keep_and_deduplicate(
        docs, cluster_near_duplicates(docs, similarity).filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), group_size: int = 32
) -> DataFrame:
    """Return each similar pair once, as ``doc_id``, ``other_id``, ``jaccard`` and ``is_copy``.

    Identical sets are not expanded into all pairs. When ``is_copy`` is true, ``other_id`` is the representative
    of ``doc_id``, which has the same matches. The output is still quadratic in the size of a near-duplicate
    cluster; :func:`cluster_near_duplicates` avoids that.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        matrix = build_token_groups(docs, similarity, group_size, workspace)
        unmerged = matrix._replace(
            members=matrix.members.withColumn("label", F.col("set_id"))
        )
        inter_group_edges = _verify_candidates(
            _all_candidate_groups(_prefix_shingles(unmerged.members, similarity)),
            unmerged,
            similarity,
        )
        intra_group_edges = matrix.documents.select("row_id", F.explode("links"))
        duplicate_edges = matrix.documents.filter("row_id != set_id").select(
            "row_id", "set_id", "size"
        )
        edges = (
            inter_group_edges.union(intra_group_edges)
            .union(duplicate_edges)
            .toDF("row_id", "other_row", "overlap")
        )
        rows = matrix.documents.select("row_id", "row_key.doc_id", "size", "set_id")
        other_rows = rows.drop("set_id").toDF("other_row", "other_id", "other_size")
        return materialize(
            edges.join(rows, "row_id")
            .join(other_rows, "other_row")
            .select(
                "doc_id",
                "other_id",
                (
                    F.col("overlap")
                    / (F.col("size") + F.col("other_size") - F.col("overlap"))
                ).alias("jaccard"),
                (F.col("row_id") != F.col("set_id")).alias("is_copy"),
            )
        )


def _prefix_shingles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    Only shingles from that position onward can then overlap, which caps the other set's size at ``reach``.
    """
    percent = similarity.percent
    size = F.col("size")
    num_shared = F.size("shared")
    min_overlap = F.floor((percent * size + 99) / 100)
    prefix = F.slice("shared", 1, (num_shared - min_overlap + 1).cast("int"))
    remaining = (F.col("shared") - F.col("place")).cast("bigint")
    return members.select(
        "set_id",
        "group_id",
        "label",
        "size",
        num_shared.alias("shared"),
        F.posexplode(prefix).alias("place", "token"),
    ).withColumn("reach", F.floor(remaining * (100 + percent) / percent) - size)


def _prefix_index_entries(rare: DataFrame) -> DataFrame:
    """Return the prefix shingles that index a set for probes by sets of equal or larger size."""
    return rare.filter("reach >= size")


def _central_candidate_groups(rare: DataFrame) -> DataFrame:
    """Pick one candidate group per prefix shingle: that of the set where its relative position is earliest."""
    centrality = F.struct(F.col("reach") / F.col("size"), "group_id")
    central_groups = (
        _prefix_index_entries(rare)
        .groupBy("token")
        .agg(F.max_by("group_id", centrality).alias("candidate"))
    )
    return join_summary(rare, central_groups, "token")


def _all_candidate_groups(rare: DataFrame) -> DataFrame:
    """For each set, find all groups that may contain a similar set of equal or smaller size with another label.

    Labels are joined before sets, so a shingle shared by thousands of sets in one component costs one row.
    """
    probes = rare.withColumn("largest_partner", F.least("size", "reach"))
    entries = _prefix_index_entries(rare).withColumnsRenamed(
        {"label": "other_label", "group_id": "candidate"}
    )
    size_bounds = F.min("size").alias("other_size"), F.max("reach").alias("other_reach")
    size_filter = (F.col("other_size") <= F.col("largest_partner")) & (
        F.col("size") <= F.col("other_reach")
    )

    label_probes = probes.groupBy("token", "label").agg(
        F.min("size").alias("size"), F.max("largest_partner").alias("largest_partner")
    )
    label_pairs = (
        join_summary(
            label_probes.hint("rebalance"),
            entries.groupBy("token", "other_label").agg(*size_bounds),
            "token",
        )
        .filter(size_filter & (F.col("label") != F.col("other_label")))
        .select("token", "label", "other_label")
    )
    groups = entries.groupBy("token", "other_label", "candidate").agg(*size_bounds)
    return join_summary(
        probes.join(label_pairs, ["token", "label"]), groups, ["token", "other_label"]
    ).filter(size_filter)


def _verify_candidates(
    candidates: DataFrame, matrix: TokenGroups, similarity: Similarity
) -> DataFrame:
    """Compare each ``set_id`` with its ``candidate`` groups and return the label pairs that meet the threshold."""
    candidate_pairs = (
        candidates.filter("candidate != group_id")
        .select("set_id", "candidate")
        .distinct()
    )
    queries = candidate_pairs.join(matrix.members, "set_id").select(
        "candidate", "label", "size", "shared"
    )
    groups = (
        matrix.members.groupBy("group_id")
        .agg(F.collect_list(F.struct("label", "size", "shared")).alias("members"))
        .join(matrix.unions, "group_id")
        .withColumnsRenamed({"group_id": "candidate", "shared": "union"})
    )

    def count_overlap(tokens: Column | str) -> Column:
        return F.size(F.array_intersect(tokens, "shared")).cast("bigint")

    def add_if_similar(acc: Column, member: Column) -> Column:
        is_new = (member["label"] != F.col("label")) & ~F.map_contains_key(
            acc, member["label"]
        )
        edge = F.map_filter(
            F.create_map(member["label"], count_overlap(member["shared"])),
            lambda _, overlap: similarity.reached(
                overlap, F.col("size"), member["size"]
            ),
        )
        return F.when(is_new, F.map_concat(acc, edge)).otherwise(acc)

    # A match is no smaller than the group's smallest member, or than the threshold times the query size.
    min_match_size = F.greatest(
        "smallest", F.floor(similarity.percent * F.col("size") / 100)
    )
    may_match = similarity.reached(
        count_overlap("union"), F.col("size"), min_match_size
    )
    edges = F.aggregate(
        "members", F.create_map().cast("map<bigint, bigint>"), add_if_similar
    )
    filtered_candidates = join_summary(queries, groups, "candidate").filter(may_match)
    return (
        filtered_candidates.select(
            "label", F.explode(edges).alias("other_label", "overlap")
        )
        .groupBy(
            F.greatest("label", "other_label").alias("one"),
            F.least("label", "other_label").alias("other"),
        )
        .agg(F.max("overlap").alias("overlap"))
    )


def _merge_components(
    matrix: TokenGroups, edges: DataFrame, workspace: Workspace
) -> TokenGroups:
    """Replace each label with the smallest label in its connected component."""
    edges, _, metrics = workspace.stage(edges, links=F.count("*"))
    if not metrics["links"]:
        return matrix
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "label"
    )

    def relabel(df: DataFrame) -> DataFrame:
        relabelled = join_summary(df, components, "label", "left").withColumn(
            "label", F.coalesce("component", "label")
        )
        return workspace.stage(relabelled.drop("component", "text", "links")).rows

    return matrix._replace(
        documents=relabel(matrix.documents), members=relabel(matrix.members)
    )
