"""Maintain the reschedule star schema when the order lookup arrives later than the history.

A full reload silently drops the reschedules of orders that are not in the lookup yet. This module stores them as
pending instead, with sequence numbers and reason ids already assigned. Each reschedule is either pending or stored
under every id of its order, so a lookup update only moves rows and needs neither the history nor a dimension rebuild.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.plans.loading.refresh import extract_history
from millwright.plans.reschedules.star import (
    REASON_ID,
    build_star,
    number_reschedules,
    prepare_order_lookup,
)
from millwright.sources.batch_table import BatchTable
from millwright.sources.releases import ReleaseStore
from millwright.sources.schemas import (
    LONG,
    TIMESTAMP_NTZ,
    ORDER_LOOKUP,
    REASON_DIMENSION,
    RESCHEDULE_FACTS,
    TEXT,
    Table,
)
from millwright.sources.store import Location, open_store, read_table
from millwright.workspace import new_scratch_folder, stage, staging_scope

logger = logging.getLogger(__name__)

PENDING_RESCHEDULES = Table(
    "held_reschedules",
    numero_otm=TEXT,
    n_reprogramacion=LONG,
    fecha_inicio=TIMESTAMP_NTZ,
    motivo_reprogramacion_id=LONG,
)
LOOKUP_ENTRIES = Table("lookup_entries", numero_otm=TEXT, otm_id=LONG)
INITIAL_PENDING_ORDERS = Table("first_held_orders", numero_otm=TEXT)

_FACT_KEY = ["otm_id", "n_reprogramacion"]


class LateArrivingStar:
    """A star schema stored in a folder with its pending reschedules and the applied order lookup.

    Each lookup update is one batch that writes the changed entries, then facts, then pending reschedules. Readers see
    only completed batches. An interrupted batch is resumed from its stored entries before another lookup is applied.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.dimension = BatchTable(spark, folder, REASON_DIMENSION)
        self.entries = BatchTable(
            spark, folder, LOOKUP_ENTRIES, key=LOOKUP_ENTRIES.columns
        )
        self.facts = BatchTable(spark, folder, RESCHEDULE_FACTS, key=_FACT_KEY)
        self.held = BatchTable(
            spark, folder, PENDING_RESCHEDULES, key=["numero_otm", "n_reprogramacion"]
        )
        self.first_held = BatchTable(spark, folder, INITIAL_PENDING_ORDERS)

    def load(self, history: DataFrame, order_lookup: DataFrame) -> None:
        """Run the initial load into a new folder from the full history and ``order_lookup``."""
        self.entries.write(0, prepare_order_lookup(order_lookup))
        entries = self.entries.read()
        with staging_scope(self.spark):
            star = build_star(history)
            numbered = stage(number_reschedules(star.reschedules, star.dimension))
            self.dimension.write(0, star.dimension)
            self.facts.write(0, _join_order_ids(numbered, entries))
            self.held.write(
                0,
                skew_join(
                    numbered, _distinct_orders(entries), "numero_otm", "left_anti"
                ),
            )
        self.first_held.write(0, _distinct_orders(self.held.read()))

    def apply(self, order_lookup: DataFrame) -> None:
        """Sync facts and pending reschedules with an updated lookup. Nothing is written if it is unchanged."""
        self._catch_up()
        incoming = prepare_order_lookup(order_lookup).withColumn("net", F.lit(1))
        stored = self.entries.read().withColumn("net", F.lit(-1))
        net_counts = (
            incoming.unionByName(stored)
            .groupBy(*LOOKUP_ENTRIES.columns)
            .agg(F.sum("net").alias("net"))
        )
        with staging_scope(self.spark):
            if not (changed_entries := stage(net_counts.filter("net != 0"))).isEmpty():
                self.entries.write(
                    self.entries.next_batch(),
                    changed_entries,
                    delete_where=F.col("net") < 0,
                )
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the facts with order numbers. ``was_held`` flags the orders left pending by the initial load."""
        next_batch = self.held.next_batch()
        initially_pending = self.first_held.read().withColumn("was_held", F.lit(True))
        orders = skew_join(
            self.entries.read(next_batch),
            initially_pending,
            "numero_otm",
            keys_like=self.entries.all_versions(),
        )
        orders = stage(orders.fillna({"was_held": False}))
        facts = skew_join(
            self.facts.read(next_batch),
            orders,
            "otm_id",
            keys_like=self.facts.all_versions(),
        )
        return facts.select(
            *_FACT_KEY, "numero_otm", "fecha_inicio", REASON_ID, "was_held"
        )

    def _catch_up(self) -> None:
        for batch in range(self.held.next_batch(), self.entries.next_batch()):
            with staging_scope(self.spark):
                self._follow(batch)
            logger.info("lookup %d applied to the reschedule star", batch)

    def _follow(self, batch: int) -> None:
        affected_orders = stage(_distinct_orders(self.entries.written_in(batch)))
        old_entries, new_entries = (
            stage(self.entries.read(before, matching=affected_orders))
            for before in (batch, batch + 1)
        )
        reschedules = stage(self._reschedules_of(affected_orders, old_entries, batch))

        inserts = stage(_join_order_ids(reschedules, new_entries.subtract(old_entries)))
        # When an id is reassigned to another order, do not delete the facts inserted for the new order.
        deletes = _join_order_ids(reschedules, old_entries.subtract(new_entries)).join(
            inserts.select(*_FACT_KEY), _FACT_KEY, "left_anti"
        )
        changes = inserts.withColumn("gone", F.lit(False)).unionByName(
            deletes.withColumn("gone", F.lit(True))
        )
        self.facts.write(batch, changes, delete_where=F.col("gone"))

        flagged = skew_join(
            reschedules,
            _distinct_orders(new_entries).withColumn("listed", F.lit(True)),
            "numero_otm",
        )
        self.held.write(
            batch,
            flagged.filter("is_held = (listed IS NOT NULL)"),
            delete_where=F.col("is_held"),
        )

    def _reschedules_of(
        self, orders: DataFrame, entries: DataFrame, batch: int
    ) -> DataFrame:
        """Return the reschedules of ``orders`` before ``batch``. An order's ids have identical facts, so read only one."""
        min_order_ids = stage(
            entries.groupBy("numero_otm").agg(F.min("otm_id").alias("otm_id"))
        )
        facts = stage(self.facts.read(batch, matching=min_order_ids.select("otm_id")))
        released = skew_join(facts, min_order_ids, "otm_id").select(
            *PENDING_RESCHEDULES.columns, F.lit(False).alias("is_held")
        )
        return released.unionByName(
            self.held.read(batch, matching=orders).withColumn("is_held", F.lit(True))
        )


def held_reschedule_release(
    spark: SparkSession,
    source: Location,
    destination: str | None = None,
    newer_lookup: Location | DataFrame | None = None,
    reload: bool = False,
) -> DataFrame:
    """Release pending reschedules that now match the lookup, move unmatched facts to pending, and return the facts.

    Args:
        spark: The Spark session.
        source: Location of the history and lookup for the initial load, which runs if ``destination`` has no star schema.
        destination: Folder for the star schema and the pending reschedules.
        newer_lookup: The lookup to apply, or the location of its ``orden_man``. Defaults to the source's current lookup.
        reload: Whether to rebuild from the source. Required once the history has changed.
    """
    source_store = open_store(spark, source)
    releases = ReleaseStore(spark, destination or new_scratch_folder(spark))
    with staging_scope(spark):
        if not isinstance(newer_lookup, DataFrame):
            newer_lookup = read_table(spark, newer_lookup or source_store, ORDER_LOOKUP)
        if reload or not releases.published():
            history = extract_history(source_store)
            order_lookup = source_store.read(ORDER_LOOKUP)
            with releases.next() as release:
                LateArrivingStar(spark, release.folder).load(history, order_lookup)
        star = LateArrivingStar(spark, releases.published()[0].folder)
        star.apply(ORDER_LOOKUP.conform(newer_lookup))
    return star.read()


def _distinct_orders(df: DataFrame) -> DataFrame:
    return df.select("numero_otm").distinct()


def _join_order_ids(reschedules: DataFrame, entries: DataFrame) -> DataFrame:
    return skew_join(
        reschedules, entries, "numero_otm", "inner", repeated_keys=True
    ).select(*RESCHEDULE_FACTS.columns)
