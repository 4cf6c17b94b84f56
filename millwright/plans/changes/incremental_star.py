"""Incrementally update the reschedule star schema from the change feed, keeping reason ids stable."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.operators.numbering import build_new_dimension_rows
from millwright.plans.changes.impact import (
    compute_fact_changes,
    find_orders_to_reimpute,
    find_changed_mode_groups,
    get_affected_orders,
    get_affected_reschedules,
    compute_vote_deltas,
)
from millwright.plans.changes.merging import (
    FIRST_LOAD,
    StoredHistory,
    daily_batches,
    read_feed,
)
from millwright.plans.changes.star_rows import StarRows
from millwright.plans.changes.stored_modes import StoredModes
from millwright.plans.reschedules.history import (
    global_sort_keys,
    filter_maintenance_rows,
    reschedule_rows,
)
from millwright.plans.reschedules.reasons import RULE_COLUMNS, count_votes, fill_reasons
from millwright.plans.reschedules.star import (
    FACT_SOURCE_COLUMNS,
    REASON_ID,
    REASON_TEXT,
    build_facts,
    with_reason_descriptions,
    get_first_occurrences,
    with_order_ids,
)
from millwright.sources.batch_table import BatchTable
from millwright.sources.schemas import (
    ORDER_LOOKUP,
    ORDER_PLANS,
    REASON_DIMENSION,
    RESCHEDULE_FACTS,
)
from millwright.sources.store import Location, read_table
from millwright.workspace import new_scratch_folder, stage, staging_scope

logger = logging.getLogger(__name__)


class IncrementalStar:
    """A star schema stored in a folder with the history and vote counts it is derived from.

    Each batch writes history, projected rows, votes, modes, new reasons and facts, in that order. Facts are written
    last, so their batches act as commit markers, and the next run resumes an interrupted batch.
    A batch scans the projected rows but only processes those of affected orders. It never reads stored facts.

    Args:
        spark: The Spark session.
        folder: Folder that stores the tables.
        orders: The order lookup, which must not change between batches.
    """

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame) -> None:
        self.orders = orders
        self.history = StoredHistory(spark, folder)
        self.rows = StarRows(spark, folder)
        self.modes = StoredModes(spark, folder)
        self.dimension = BatchTable(spark, folder, REASON_DIMENSION)
        self.facts = BatchTable(
            spark, folder, RESCHEDULE_FACTS, key=["otm_id", "n_reprogramacion"]
        )

    def load(self, history: DataFrame) -> None:
        """Run the initial load from the full history, unless it has already completed."""
        if not self.facts.has(FIRST_LOAD):
            with staging_scope(history.sparkSession):
                self._load(history)

    def apply(self, feed: DataFrame) -> None:
        """Apply the new changes in ``feed``, one batch per day. Only potentially affected orders are recomputed."""
        with staging_scope(feed.sparkSession):
            self._catch_up()
            for changes in daily_batches(self.history.sift(feed)):
                self.history.merge(changes)
                self._catch_up()

    def read(self) -> DataFrame:
        """Return the current facts with their reason descriptions."""
        return with_reason_descriptions(
            self.facts.read(),
            self.dimension.read(),
            keys_like=self.facts.all_versions(),
        )

    def _load(self, history: DataFrame) -> None:
        self.history.load(history)
        self.rows.catch_up(self.history.versions)
        rows = filter_maintenance_rows(self.rows.read(before=FIRST_LOAD + 1))
        reschedules = stage(
            reschedule_rows(rows).select(*FACT_SOURCE_COLUMNS, *RULE_COLUMNS)
        )
        self.modes.add_votes(FIRST_LOAD, count_votes(reschedules))
        imputed = stage(
            fill_reasons(reschedules, self.modes.read()).select(
                *FACT_SOURCE_COLUMNS, "reason"
            )
        )
        dimension = self._add_reasons(FIRST_LOAD, imputed)
        self.facts.write(FIRST_LOAD, build_facts(imputed, dimension, self.orders))

    def _catch_up(self) -> None:
        self.rows.catch_up(self.history.versions)
        for batch in range(self.facts.next_batch(), self.history.versions.next_batch()):
            with staging_scope(self.orders.sparkSession):
                self._follow(batch)
            logger.info("batch %d applied to the reschedule star", batch)

    def _follow(self, batch: int) -> None:
        changes = self.history.versions.written_in(batch)
        # Superseded row versions may mark extra orders as affected, which is cheaper than filtering them out.
        versions = self.rows.all_versions(before=batch)
        changed_ids = changes.select("src_id")
        replaced_rows = skew_join(
            versions,
            changed_ids,
            "src_id",
            "left_semi",
            keys_like=changed_ids,
            narrow="rows",
        )
        affected_orders = stage(get_affected_orders(replaced_rows, changes))
        reschedules = get_affected_reschedules(
            self.rows.read(batch, matching=affected_orders), changes
        )
        changed_reschedules = stage(reschedules.filter("in_old != in_new"))

        self.modes.add_votes(batch, compute_vote_deltas(changed_reschedules))
        old_modes = stage(self.modes.read(before=batch))
        new_modes = stage(self.modes.read(before=batch + 1))
        # Imputation only reuses existing reasons, so a new reason can only come from a newly added reschedule.
        dimension = self._add_reasons(batch, changed_reschedules.filter("NOT in_old"))

        history_to_reimpute = changes.limit(0)
        if not (
            changed_groups := find_changed_mode_groups(old_modes, new_modes)
        ).isEmpty():
            orders_to_reimpute = find_orders_to_reimpute(
                versions, affected_orders, changed_groups
            )
            history_to_reimpute = self.rows.read(
                batch, matching=stage(orders_to_reimpute)
            )
        fact_changes = compute_fact_changes(
            reschedules, history_to_reimpute, old_modes, new_modes, dimension
        )
        fact_changes = fact_changes.select("numero_otm", "n_reprogramacion", "new.*")
        fact_changes = stage(fact_changes.withColumnRenamed("reason", REASON_ID))
        facts = with_order_ids(
            fact_changes, self.orders, keys_like=fact_changes, few_orders=True
        )
        self.facts.write(batch, facts, delete_where=F.col(REASON_ID).isNull())

    def _add_reasons(self, batch: int, reschedules: DataFrame) -> DataFrame:
        """Append the new reasons in ``reschedules`` and return the full dimension."""
        existing = self.dimension.read(before=batch)
        first_occurrences = get_first_occurrences(
            reschedules.filter("reason IS NOT NULL").select(
                *FACT_SOURCE_COLUMNS, "reason"
            )
        )
        self.dimension.write(
            batch,
            build_new_dimension_rows(
                existing, first_occurrences, REASON_TEXT, REASON_ID, global_sort_keys()
            ),
        )
        return self.dimension.read(before=batch + 1)


def reschedule_fact_incremental(
    spark: SparkSession,
    source: Location,
    destination: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Load the star schema into ``destination``, apply the change feed in daily batches, and return the final facts."""
    feed = read_feed(spark, source, until)
    star = IncrementalStar(
        spark,
        destination or new_scratch_folder(spark),
        read_table(spark, source, ORDER_LOOKUP),
    )
    star.load(read_table(spark, source, ORDER_PLANS))
    star.apply(feed)
    return star.read()
