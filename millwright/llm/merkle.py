"""A Merkle manifest that verifies a whole dataset with one root digest and each row with a short inclusion proof.

Each row is a leaf. Each partition, such as a language, has its own subtree, and the subtree roots (subroots) are
combined in a top-level tree. All levels are stored as node rows with parent pointers, which a recursive CTE follows
from every leaf. Digests are SHA-256, and a parent hashes its children's digests concatenated as lower-case hex.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from millwright.llm.batches import column_named
from millwright.operators.lookup import skew_join
from millwright.operators.numbering import number_rows
from millwright.operators.sequencing import row_number, with_window_measures
from millwright.session import with_settings
from millwright.sources.schemas import INT, LONG, TEXT, Table
from millwright.workspace import stage, new_staging_folder, staging_scope

NODES = Table(
    "nodes",
    node=LONG,
    parent=LONG,
    place=INT,
    digest=BinaryType(),
    children=BinaryType(),
    is_subroot=BooleanType(),
    first_leaf=LONG,
    last_leaf=LONG,
    doc_id=LONG,
    part=TEXT,
)

_DIGEST_BYTES = 32
# The low bits of a node id encode its level. The top-level tree's levels start above any that a subtree can reach.
_LEVELS, _FIRST_TOP_LEVEL = 128, 64
_PROOF_QUERY_SETTINGS = {
    # By default, Spark fails a recursive query after a million rows.
    "spark.sql.cteRecursionRowLimit": "-1",
    # The result gets only as many tasks as the anchor step, and each leaf row grows about 30x during the recursion.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
}

_PROOF_STATE_TYPE = """ARRAY<STRUCT<
    doc_id: BIGINT, leaf: BINARY, subroot: BINARY, place: INT, folded: BINARY,
    proof: ARRAY<STRUCT<place: INT, siblings: BINARY>>
>>"""

# Each leaf has its own proof and recomputed digest, but sibling leaves are grouped into one row. Spark shuffles the
# rows after each step, and the nearly identical proofs only compress well when they are adjacent.
_PROOF_QUERY = f"""
WITH RECURSIVE climb (stripe, parent, leaves) MAX RECURSION LEVEL {_LEVELS} AS (
    SELECT stripe, parent, CAST(leaves AS {_PROOF_STATE_TYPE}) FROM {{starts}}
    UNION ALL
    SELECT climb.stripe, step.parent, CAST(transform(climb.leaves, one -> struct(
        one.doc_id,
        one.leaf,
        coalesce(one.subroot, step.subroot),
        step.place,
        unhex(sha2(lower(hex(overlay(step.children, one.folded, one.place * {_DIGEST_BYTES} + 1))), 256)),
        concat(one.proof, array(named_struct(
            'place', one.place,
            'siblings', overlay(step.children, X'', one.place * {_DIGEST_BYTES} + 1, {_DIGEST_BYTES})
        )))
    )) AS {_PROOF_STATE_TYPE})
    FROM climb JOIN {{steps}} step ON step.node = climb.parent AND step.stripe = climb.stripe
)
SELECT inline(leaves) FROM climb WHERE parent IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest, stored in ``folder``, for a table with an integer ``doc_id``.

    A leaf is the digest of a row's ``columns`` cast to strings. Each is encoded as ``-`` if null, and otherwise as its
    UTF-8 byte length, a colon and its full value. Other columns are ignored.

    Attributes:
        spark: The Spark session.
        folder: Directory where the node rows are stored.
        columns: Columns to hash, in order.
        part: Partition column. Each value, cast to a string, gets a subroot. Values sort bytewise, nulls first.
        arity: Number of consecutive nodes per parent. The last group in a level may be smaller, even a single node.
        stripe_leaves: Number of leaves per stripe. The proof query replicates each internal node, including the root,
            once per stripe it covers. Does not affect results.
    """

    spark: SparkSession
    folder: str
    columns: Sequence[str]
    part: str
    arity: int = 8
    stripe_leaves: int = 4096

    def write(self, docs: DataFrame) -> None:
        """Build the Merkle trees for ``docs`` and write them to ``folder``, which must not exist yet.

        Within a partition, leaves are sorted by ``doc_id`` (nulls first), then digest. Duplicate rows each get a leaf.
        A single leaf is its own subroot, a single subroot is the root, and an empty table has no nodes.
        """
        if self.arity < 2:
            raise ValueError("a parent takes at least two children")
        with staging_scope(self.spark):
            numbered = number_rows(
                stage(self._leaves(docs)),
                "first_leaf",
                ["part", "doc_id", "digest", "id"],
                0,
            )
            partitions = stage(
                numbered.groupBy("part").agg(
                    F.min("first_leaf").alias("origin"), F.count("*").alias("width")
                )
            )
            n_partitions, max_width = partitions.agg(
                F.count("*"), F.zeroifnull(F.max("width"))
            ).first()
            leaves = skew_join(numbered, partitions, "part", null_safe=True).selectExpr(
                "*",
                f"first_leaf * {_LEVELS} AS node",
                "first_leaf AS last_leaf",
                "first_leaf - origin AS slot",
            )
            lower_levels, subroots = self._grow(leaves, max_width, 0)
            subroots = number_rows(subroots.drop("slot"), "slot", ["first_leaf"], 0)
            subroot_cols = {
                "origin": F.lit(0),
                "width": F.lit(n_partitions),
                "is_subroot": F.lit(True),
            }
            upper_levels, root = self._grow(
                subroots.withColumns(subroot_cols), n_partitions, _FIRST_TOP_LEVEL
            )
            empty_nodes = self.spark.range(0).select(
                *[F.lit(None).alias(name) for name in NODES.columns]
            )
            nodes = NODES.conform(
                _union_by_name(
                    [*lower_levels, *upper_levels, root, NODES.conform(empty_nodes)]
                )
            )
            nodes.fillna({"is_subroot": False}).write.parquet(self.folder)

    def nodes(self) -> DataFrame:
        """Read every ``node`` with its ``digest``, ``parent``, index among its siblings (``place``) and leaf range.

        Leaves also have ``doc_id`` and ``part``. Internal nodes have the concatenated digests of their ``children``.
        """
        return self.spark.read.schema(NODES.schema).parquet(self.folder)

    def root(self) -> str | None:
        """Return the root digest as hex, or ``None`` if the dataset is empty."""
        root_rows = self.nodes().filter("parent IS NULL").select("digest").collect()
        return root_rows[0].digest.hex() if root_rows else None

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset by recomputing the root from each row's digest and the proof for its ``doc_id``.

        Returns one row per leaf with the manifest's ``doc_id``, ``leaf``, ``subroot`` and ``root``; the ``proof``,
        which lists the child index (``place``) and left-to-right ``siblings`` at each level, bottom-up; the root
        recomputed from the copy (``folded_root``); and whether the two roots match (``verified``). A row missing from
        the copy has a null ``folded_root``, and a row found only in the copy has a null ``leaf``. Both fail
        verification. Rows with duplicate or null ids are matched to leaves in partition and digest order, so
        modifying one of them may fail the others too.
        """
        proof_manifest = replace(
            self, spark=with_settings(self.spark, _PROOF_QUERY_SETTINGS)
        )
        result_path = new_staging_folder(self.spark)
        with staging_scope(self.spark):
            paired_path = new_staging_folder(self.spark)
            self._paired(stage(self._leaves(docs))).write.parquet(paired_path)
            schema = stage(
                proof_manifest._climb(proof_manifest.spark.read.parquet(paired_path)),
                result_path,
            ).schema
        root = F.lit(self.root()).cast("string")
        recomputed_root = _to_hex("folded")
        return (
            self.spark.read.schema(schema)
            .parquet(result_path)
            .select(
                "doc_id",
                _to_hex("leaf").alias("leaf"),
                _to_hex("subroot").alias("subroot"),
                root.alias("root"),
                F.transform(
                    "proof",
                    lambda step: step.withField("siblings", _to_hex(step.siblings)),
                ).alias("proof"),
                recomputed_root.alias("folded_root"),
                F.coalesce(recomputed_root == root, F.lit(False)).alias("verified"),
            )
        )

    def _leaves(self, docs: DataFrame) -> DataFrame:
        """Compute each row's digest, plus an ``id`` that distinguishes duplicate rows once materialized."""
        string_cols = [column_named(name).cast("string") for name in self.columns]
        fields = [
            F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        ]
        return docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            column_named(self.part).cast("string").alias("part"),
            F.unhex(F.sha2(F.concat(*fields), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("id"),
        )

    def _grow(
        self, nodes: DataFrame, max_width: int, level: int
    ) -> tuple[list[DataFrame], DataFrame]:
        """Build all trees bottom-up at once, and return their levels with parent pointers and the root of each tree.

        Each node carries its index in its level (``slot``), that level's ``width`` and its tree's id offset (``origin``).
        """
        levels = []
        roots = []
        parent_slot = F.expr(f"slot DIV {self.arity}")
        while max_width > 1:
            level = level + 1
            max_width = -(-max_width // self.arity)
            parent_cols = {
                "parent": (F.col("origin") + parent_slot) * _LEVELS + level,
                "place": F.expr(f"int(slot % {self.arity})"),
            }
            roots.append(nodes.filter("width = 1"))
            levels.append(nodes.filter("width > 1").withColumns(parent_cols))
            width = F.expr(f"(width - 1) DIV {self.arity} + 1").alias("width")
            parents = (
                levels[-1]
                .groupBy(
                    F.col("parent").alias("node"),
                    "origin",
                    parent_slot.alias("slot"),
                    width,
                )
                .agg(
                    F.expr("listagg(digest) WITHIN GROUP (ORDER BY place)").alias(
                        "children"
                    ),
                    F.min("first_leaf").alias("first_leaf"),
                    F.max("last_leaf").alias("last_leaf"),
                )
            )
            nodes = stage(
                parents.withColumn("digest", F.unhex(F.sha2(_to_hex("children"), 256)))
            )
        return levels, _union_by_name([*roots, nodes])

    def _paired(self, copy_leaves: DataFrame) -> DataFrame:
        """Full outer join the stored leaves to the digests of ``copy_leaves``, which are aliased as ``folded``."""
        leaves = _with_occurrence_keys(
            self.nodes().filter("children IS NULL"), "node"
        ).drop("doc_id")
        copy_digests = _with_occurrence_keys(copy_leaves, "id").select(
            "twin", F.col("digest").alias("folded")
        )
        return (
            leaves.join(copy_digests, "twin", "full")
            .withColumn("doc_id", F.col("twin.doc_id"))
            .drop("twin")
        )

    def _climb(self, paired: DataFrame) -> DataFrame:
        """Return the proof and recomputed root for each leaf in ``paired``, plus the rows with no matching leaf."""
        subroot = F.when(F.col("is_subroot"), F.col("digest")).alias("subroot")
        first_stripe, last_stripe = (
            F.expr(f"{end}_leaf DIV {self.stripe_leaves}") for end in ("first", "last")
        )
        stripes = F.explode(F.sequence(first_stripe, last_stripe)).alias("stripe")
        internal_nodes = (
            self.nodes().filter("children IS NOT NULL").select("*", subroot, stripes)
        )
        initial_state = F.struct(
            "doc_id", "digest", subroot, "place", "folded", F.array()
        )
        leaf_groups = paired.filter("node IS NOT NULL").groupBy(
            first_stripe.alias("stripe"), "parent"
        )
        proofs = self.spark.sql(
            _PROOF_QUERY,
            starts=leaf_groups.agg(F.collect_list(initial_state).alias("leaves")),
            steps=internal_nodes,
        )
        return _union_by_name(
            [proofs.drop("place"), paired.filter("node IS NULL").select("doc_id")]
        )


def _with_occurrence_keys(leaves: DataFrame, tiebreaker: str) -> DataFrame:
    """Add the join key ``twin``: a struct of ``doc_id`` and the row number within that id."""
    numbered = with_window_measures(
        leaves, ["doc_id"], ["part", F.hex("digest"), tiebreaker], twin=row_number()
    )
    return numbered.withColumn("twin", F.struct("doc_id", "twin"))


def _to_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
