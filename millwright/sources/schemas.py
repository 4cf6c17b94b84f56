"""Declared schemas for the source and warehouse tables.

Spanish names come from the maintenance system: *faena* is a site, *OTM* a maintenance work order,
*motivo* a reason, *reprogramación* a reschedule and *compra* a purchase.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


class Table:
    """A table definition: its name and column types."""

    def __init__(self, name: str, /, **types: DataType) -> None:
        self.name = name
        self.types = types
        self.columns = list(types)
        self.schema = StructType(
            [StructField(column, data_type) for column, data_type in types.items()]
        )

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise if any declared column is missing. Spark would otherwise silently read it as nulls."""
        present = {column.lower() for column in actual_columns}
        missing = [column for column in self.columns if column not in present]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in schema order and cast them to their declared types."""
        self.require_columns(df.columns)
        return df.selectExpr(
            *[
                f"CAST(`{column}` AS {dtype.simpleString()}) AS `{column}`"
                for column, dtype in self.types.items()
            ]
        )


class Catalog(Table):
    """A lookup table of ids and descriptions. A database may name the id column differently or omit it."""

    def __init__(self, name: str, id_column: str, description_column: str) -> None:
        super().__init__(name, **{id_column: LONG, description_column: TEXT})
        self.id_column = id_column
        self.description_column = description_column


# The eight fields that the maintenance system records each time an order's plan is saved.
PLAN_FIELDS = {
    "nombre_faena": TEXT,
    "codigo_interno": TEXT,
    "actividad": TEXT,
    "estado_actividad": TEXT,
    "fecha_original": TIMESTAMP_NTZ,
    "numero_otm": TEXT,
    "fecha_inicio": TIMESTAMP_NTZ,
    "motivo_no_cumplimiento": TEXT,
}

ORDER_HISTORY = Table(
    "order_history", src_id=LONG, **PLAN_FIELDS, recorded_at=TIMESTAMP_NTZ
)
HISTORY_CHANGES = Table(
    "history_changes",
    change_id=LONG,
    op=TEXT,
    received_at=TIMESTAMP_NTZ,
    src_id=LONG,
    **PLAN_FIELDS,
)
HISTORY_DUMP = Table("history_dump", dump_line_id=LONG, file_name=TEXT, raw_line=TEXT)
ORDER_LOOKUP = Table("orden_man", otm_id=LONG, otm_desc=TEXT)
PURCHASES = Table(
    "purchases",
    line_id=LONG,
    numero_otm=TEXT,
    requested_at=TIMESTAMP_NTZ,
    motivo_compra=TEXT,
    item_material_o_servicio=TEXT,
)
PURCHASE_REVIEWS = Table(
    "purchase_reviews", review_id=LONG, line_id=LONG, item_label=TEXT
)
EXTRA_TERMS = Table("extra_terms", term=TEXT, kind=TEXT)
EXTRA_ABBREVIATIONS = Table("extra_abbreviations", abbreviation=TEXT, expansion=TEXT)

# Full reloads need fewer source columns than the reports do.
ORDER_PLANS = Table("order_history", src_id=LONG, **PLAN_FIELDS)
HISTORY_VIEW = Table("order_history", **PLAN_FIELDS)
PURCHASE_TEXTS = Table("purchases", motivo_compra=TEXT, item_material_o_servicio=TEXT)

REASON_DIMENSION = Catalog(
    "motivo_reprogramacion", "motivo_reprogramacion_id", "motivo_reprogramacion_desc"
)
RESCHEDULE_FACTS = Table(
    "reprogramacion_otm",
    otm_id=LONG,
    n_reprogramacion=LONG,
    fecha_inicio=TIMESTAMP_NTZ,
    motivo_reprogramacion_id=LONG,
)
# The "motvo" misspelling matches the actual column name in the warehouse.
REASON_CATALOG = Catalog("motivo_compra", "motivo_compra_id", "motvo_compra_desc")
ITEM_CATALOG = Catalog("item", "item_id", "item_desc")
