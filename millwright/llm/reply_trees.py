"""Flatten reply trees into conversations by selecting the highest-scoring root-to-leaf paths.

The self-joins use only ids and scores. Text is joined to the selected paths at the end, in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.grouping import first_per_group, top_per_group
from millwright.operators.lookup import skew_join
from millwright.operators.numbering import number_rows
from millwright.operators.sequencing import row_number, with_window_measures
from millwright.operators.skew import find_hot_groups
from millwright.workspace import stage

# Decimal sums do not depend on the order of addition, so tied paths compare exactly equal.
_SCORE = "decimal(24, 9)"
_SCORE_SUM = "decimal(34, 9)"

# Keyed by distance, descending: each node's ancestor at that distance and the sum of ancestor scores up to it.
AncestorTables = dict[int, DataFrame]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to reply chains for :func:`select_top_branches`.

    Every row becomes a message, including duplicates. Rows with the same turn are ordered by role, then text, with
    nulls treated as empty. Null turns sort last, and rows with a null ``conv_id`` have no parent. Consecutive
    integer turns are used directly as message ids, so only the remaining conversations need sorting.
    """
    normalized = turns.select(
        "conv_id", "turn", _string_or_empty("role"), _string_or_empty("text")
    )
    turn_number = F.col("turn").try_cast("long")
    turn_range = F.try_subtract(F.max(turn_number), F.min(turn_number))
    is_consecutive = (
        F.count_distinct(turn_number) == F.count("*")
    ) & turn_range.eqNullSafe(F.count("*") - 1)
    irregular_ids = stage(
        normalized.groupBy("conv_id")
        .agg(is_consecutive.alias("regular"))
        .filter("NOT regular")
        .select("conv_id")
    )

    regular_turns = skew_join(
        normalized, irregular_ids, "conv_id", "left_anti", null_safe=True
    ).withColumn("message_id", turn_number)
    irregular_turns = stage(
        skew_join(normalized, irregular_ids, "conv_id", "left_semi", null_safe=True)
    )
    irregular_turns = with_window_measures(
        irregular_turns,
        ["conv_id"],
        [F.isnull("turn"), "turn", "role", "text"],
        message_id=row_number(),
    )
    parent_id = F.when(
        F.col("conv_id").isNotNull(), F.try_subtract("message_id", F.lit(1))
    )
    return (
        regular_turns.unionByName(irregular_turns)
        .withColumns({"parent_id": parent_id, "score": F.lit(0.0)})
        .drop("turn")
    )


def select_top_branches(messages: DataFrame, top: int = 1) -> DataFrame:
    """Select the turns of each conversation's ``top`` root-to-leaf paths, ranked by mean message score.

    Returns ``conv_id``, ``branch`` (1-based rank), ``branch_score``, ``turn`` (0-based), ``message_id``, ``role``
    and ``text``. Ties are broken by longer path, then by smaller leaf id.

    A message with a null or missing parent is a root, and a conversation may have several. Messages in or below a
    cycle have no root and are dropped. Duplicate ids resolve to the highest-scoring message. Null scores become 0,
    and null roles and text become empty. Paths with a null ``conv_id`` are ranked but not limited by ``top``.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Extra columns are
            ignored. The text is scanned once, and the other columns several times.
        top: Number of paths to keep per conversation.
    """
    score = (
        F.zeroifnull(F.col("score").try_cast(_SCORE)).cast(_SCORE_SUM).alias("score")
    )
    messages = messages.select(
        "conv_id",
        "message_id",
        "parent_id",
        score,
        _string_or_empty("role"),
        _string_or_empty("text"),
    )
    parent = F.when(F.col("parent_id").isNotNull(), _message_key("parent_id")).alias(
        "parent"
    )
    nodes = messages.select(_message_key("message_id").alias("node"), parent, "score")
    nodes = stage(first_per_group(nodes, ["node"], [F.negative("score"), "parent"]))

    ancestor_tables, unrooted_nodes = _build_ancestor_tables(nodes)
    parent_nodes = nodes.select(F.col("parent").alias("node")).distinct()
    leaves = nodes.join(parent_nodes, "node", "left_anti").join(
        unrooted_nodes, "node", "left_anti"
    )
    order = [F.desc("branch_score"), F.desc("depth"), "leaf"]
    paths = _paths(leaves, ancestor_tables)
    top_paths = top_per_group(
        paths.filter("conv_id IS NOT NULL"), ["conv_id"], order, top, "branch"
    )
    if not (null_conv_paths := paths.filter("conv_id IS NULL")).isEmpty():
        top_paths = top_paths.unionByName(number_rows(null_conv_paths, "branch", order))
    return _join_message_texts(
        stage(_expand_paths(top_paths, ancestor_tables)), messages
    )


def _build_ancestor_tables(nodes: DataFrame) -> tuple[AncestorTables, DataFrame]:
    """Return the binary lifting tables for distances 1, 2, 4, ... and every ``node`` with no path to a root.

    Self-joining the k-th ancestor table gives the 2k-th, so the number of joins is logarithmic in the depth.
    """
    edges = nodes.select("node", F.col("parent").alias("ancestor")).dropna()
    ancestors = skew_join(
        edges,
        nodes.selectExpr("node AS ancestor", "score AS gain"),
        "ancestor",
        "inner",
    )
    ancestors = stage(ancestors.select("node", "ancestor", "gain"))

    # Each doubling drops nodes with no ancestor at that distance, until only nodes in or below cycles remain.
    ancestor_tables, prev_n_nodes = {}, None
    while (n_nodes := ancestors.count()) not in (0, prev_n_nodes):
        ancestor_tables = {2 ** len(ancestor_tables): ancestors, **ancestor_tables}
        first_hop = ancestors.toDF("node", "halfway", "so_far")
        second_hop = ancestors.toDF("halfway", "ancestor", "gain")
        doubled = skew_join(first_hop, second_hop, "halfway", "inner")
        ancestors = stage(
            doubled.select("node", "ancestor", _add_gain("so_far").alias("gain"))
        )
        prev_n_nodes = n_nodes
    return ancestor_tables, ancestors.select("node")


def _paths(leaves: DataFrame, ancestor_tables: AncestorTables) -> DataFrame:
    """Return one row per root-to-leaf path, even where paths overlap, with its ``depth`` and mean score."""
    paths = stage(leaves.selectExpr("node AS leaf", "node", "0L AS depth", "score"))
    for distance, ancestors in ancestor_tables.items():
        updates = {
            "node": F.coalesce("ancestor", "node"),
            "depth": F.col("depth")
            + F.when(F.isnull("ancestor"), 0).otherwise(distance),
            "score": _add_gain("score"),
        }
        paths = stage(
            skew_join(paths, ancestors, "node")
            .withColumns(updates)
            .select(*paths.columns)
        )
    mean_score = (F.col("score") / (F.col("depth") + 1)).cast("double")
    return paths.select(
        "leaf.conv_id", "leaf", "depth", mean_score.alias("branch_score")
    )


def _expand_paths(paths: DataFrame, ancestor_tables: AncestorTables) -> DataFrame:
    """Expand ranked ``paths`` to one row per message: ``conv_id``, ``message_id`` and its path position, ``place``."""
    path_nodes = paths.selectExpr(
        "branch", "branch_score", "leaf AS node", "depth AS turn"
    )
    for distance, ancestors in ancestor_tables.items():
        ancestor_turn = F.struct(
            F.col("ancestor").alias("node"), (F.col("turn") - distance).alias("turn")
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "turn"), ancestor_turn))
        path_nodes = (
            path_nodes.join(ancestors, "node", "left")
            .select("branch", "branch_score", node_and_ancestor)
            .filter("node IS NOT NULL")
        )
    return path_nodes.selectExpr(
        "node.conv_id",
        "node.id AS message_id",
        "struct(branch, branch_score, turn) AS place",
    )


def _join_message_texts(turns: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the message role and text to each turn from :func:`_expand_paths`."""
    version = F.struct(F.negative("score"), "parent_id", "role", "text").alias(
        "version"
    )
    combined = messages.select("conv_id", "message_id", version).unionByName(
        turns, allowMissingColumns=True
    )
    if not find_hot_groups(messages, ["conv_id"]):
        # Formatting reuses this shuffle. Skewed trees are partitioned by message, so only selected turns get colocated.
        combined = combined.repartition("conv_id")
    positions = F.collect_list("place").alias("places")
    grouped = combined.groupBy("conv_id", "message_id").agg(
        F.min("version").alias("best"), positions
    )
    return grouped.select(
        "conv_id", F.inline("places"), "message_id", "best.role", "best.text"
    )


def _add_gain(score_col: str) -> Column:
    return (F.col(score_col) + F.zeroifnull("gain")).cast(_SCORE_SUM)


def _message_key(id_col: str) -> Column:
    return F.struct(F.col("conv_id").alias("conv_id"), F.col(id_col).alias("id"))


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
