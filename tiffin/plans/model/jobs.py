"""Job definitions for the dimension and fact tables.

A job only declares DataFrame transformations. ``loader`` runs them batch by batch against stored
tables, and ``views.DerivedModel`` chains them into a single plan over the raw feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import AMOUNT_TYPE
from tiffin.functions.times import calendar_parts, month_start, open_ended_validity
from tiffin.operators.joins import lookup_join
from tiffin.operators.resolve import ParentTable, require_all_item_parents, resolve
from tiffin.operators.versions import first_per_key
from tiffin.plans.model import intakes, tables
from tiffin.plans.model.intakes import Intake
from tiffin.plans.records.payments import explode_payment_lines
from tiffin.sources.feeds import VERSION_ORDER
from tiffin.storage.tables import LOAD_NO, TableSpec


@dataclass(frozen=True, eq=False)
class ModelJob:
    """Load spec for a dimension or fact. The first valid candidate per key is never overwritten."""

    # The entity a row represents. Child tables join on ``key`` and store its id as ``<entity>_id``.
    entity: str
    key: tuple[str, ...]
    table: TableSpec
    intake: Intake
    # Final transformation applied to candidates after the parent lookups.
    finish: Callable[[DataFrame], DataFrame] = lambda resolved: resolved
    # Jobs whose rows must be loaded first, in priority order for reporting a missing parent.
    parents: tuple[ModelJob, ...] = ()
    # Candidate columns stored in the pending table while a parent is missing.
    offer_columns: Mapping[str, str] = field(default_factory=dict)
    # Columns propagated to child tables in addition to the id.
    passes_on: tuple[str, ...] = ()
    # Tracks the candidate used for each ``intake.subject`` key, if the target table does not.
    used_offers: TableSpec | None = None
    # Resolves foreign keys and returns the rows for each candidate.
    link: Callable[[DataFrame, Sequence[ParentTable]], DataFrame] = resolve
    # For multi-row candidates: the line item key, and how to regroup pending rows for a retry.
    item: tuple[str, ...] = ()
    reoffer: Callable[[DataFrame], DataFrame] = lambda pending: pending
    # Selects the batch records that a strict load processes in order. Defaults to the candidates.
    in_sequence: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def id_column(self) -> str:
        return f"{self.entity}_id"

    @property
    def pending(self) -> TableSpec:
        """The table of rows with an unresolved parent, partitioned by the ``missing`` parent."""
        columns = {**self.offer_columns, "missing": "string"}
        key = self.intake.subject + self.item
        return TableSpec("pending", self.name, columns, key, partition_by="missing")

    @property
    def has_rival_offers(self) -> bool:
        """Whether a key can have multiple pending candidates.

        If so, an unnecessary retry would drop the candidates that are not selected.
        """
        return self.pending.key != self.key

    @property
    def content(self) -> list[str]:
        """The target table columns populated from the candidates."""
        return [column for column in self.table.columns if column not in LOAD_NO]

    @property
    def routed_columns(self) -> list[str]:
        """The columns needed to route a resolved candidate to the target or pending table."""
        target_columns = self.view_names(self.content)
        return list(
            dict.fromkeys(
                [*target_columns, *self.offer_columns, *self.intake.arrival, "missing"]
            )
        )

    def itemised(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates at the target table's grain, exploding any line items."""
        return explode_payment_lines(candidates) if self.item else candidates

    def view_names(self, stored_columns: Iterable[str]) -> list[str]:
        """Map stored column names to the names used in candidates and reports."""
        aliases = {"id": self.id_column}
        if self.table.key[0] not in self.table.references:
            aliases[self.table.key[0]] = self.key[0]
        return [aliases.get(column, column) for column in stored_columns]


def _with_open_validity(resolved: DataFrame) -> DataFrame:
    return resolved.withColumns(open_ended_validity("update_ts"))


def _distinct_timestamps(orders: DataFrame) -> DataFrame:
    earliest = first_per_key(orders, ["order_ts"], intakes.ORDERS.arrival)
    return earliest.withColumns(calendar_parts("order_ts"))


def _deduplicate_products(entries: DataFrame) -> DataFrame:
    """Keep each product's earliest resolved entry, plus one pending entry per missing restaurant."""
    keyed = entries.selectExpr(
        "*", "if(missing IS NULL, NULL, restaurant_key) AS queue"
    )
    earliest = first_per_key(
        keyed, ["product_key", "queue"], intakes.MENU_ENTRIES.arrival
    )
    return _with_open_validity(earliest)


def _with_order_dates(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"order_day": F.to_date("order_ts"), "order_month": month_start("order_ts")}
    )


def _resolve_payment_parents(
    payments: DataFrame, parents: Sequence[ParentTable]
) -> DataFrame:
    """Resolve each payment's foreign keys all-or-nothing, so no order is partially settled.

    Missing parents are determined per payment. Lines are joined only to look up product ids, and
    grouping by the join key lets the optimiser eliminate that join when a report does not use them.
    """
    order, product = parents
    products_checked = require_all_item_parents(
        resolve(payments, []), "event_id", "lines", product
    )
    with_orders = resolve(
        products_checked.withColumnRenamed("missing", "_lacks"), [order]
    )
    resolved = with_orders.withColumn("missing", F.coalesce("missing", "_lacks")).drop(
        "_lacks"
    )
    product_ids = product.rows.groupBy(product.key).agg(
        F.min("product_id").alias("product_id")
    )
    return lookup_join(explode_payment_lines(resolved), product_ids, [product.key])


def _group_lines_by_payment(lines: DataFrame) -> DataFrame:
    numbered_line = F.struct(
        "line_no", F.struct(*intakes.SALES_LINE_FIELDS).alias("line")
    )
    sorted_lines = F.sort_array(F.collect_list(numbered_line))["line"]
    return lines.groupBy("event_id", "event_ts", "order_key").agg(
        sorted_lines.alias("lines")
    )


_VERSION_COLUMNS = {"update_ts": "timestamp_ntz", "read_id": "bigint"}

USERS = ModelJob("user", ("user_key",), tables.DM_USERS, intakes.USERS)
RESTAURANTS = ModelJob(
    "restaurant",
    ("restaurant_key",),
    tables.DM_RESTAURANTS,
    intakes.RESTAURANTS,
    finish=_with_open_validity,
)
TIMESTAMPS = ModelJob(
    "timestamp",
    ("order_ts",),
    tables.DM_TIMESTAMPS,
    intakes.ORDERS,
    finish=_distinct_timestamps,
    used_offers=tables.TIMED_ORDERS,
)
PRODUCTS = ModelJob(
    "product",
    ("product_key",),
    tables.DM_PRODUCTS,
    intakes.MENU_ENTRIES,
    finish=_deduplicate_products,
    parents=(RESTAURANTS,),
    in_sequence=lambda versions: versions.selectExpr(
        "_id AS restaurant_key", *VERSION_ORDER
    ),
    offer_columns={
        "product_key": "string",
        "product_name": "string",
        "product_price": AMOUNT_TYPE,
        "restaurant_key": "string",
        **_VERSION_COLUMNS,
        "position": "int",
    },
)
ORDERS = ModelJob(
    "order",
    ("order_key",),
    tables.DM_ORDERS,
    intakes.ORDERS,
    finish=_with_order_dates,
    parents=(RESTAURANTS, USERS, TIMESTAMPS),
    offer_columns={
        "order_key": "string",
        "order_status": "string",
        "user_key": "string",
        "restaurant_key": "string",
        "order_ts": "timestamp_ntz",
        **_VERSION_COLUMNS,
    },
    passes_on=(
        "order_status",
        "user_id",
        "restaurant_id",
        "timestamp_id",
        "order_day",
        "order_month",
    ),
)
COURIERS = ModelJob("courier", ("courier_key",), tables.DM_COURIERS, intakes.COURIERS)
DELIVERIES = ModelJob(
    "delivery", ("delivery_key",), tables.DM_DELIVERIES, intakes.DELIVERIES
)
SALES_FACTS = ModelJob(
    "sale",
    ("event_id", "line_no"),
    tables.FCT_PRODUCT_SALES,
    intakes.PAYMENTS,
    link=_resolve_payment_parents,
    item=("line_no",),
    reoffer=_group_lines_by_payment,
    parents=(ORDERS, PRODUCTS),
    offer_columns={
        "event_id": "bigint",
        "line_no": "int",
        "event_ts": "timestamp_ntz",
        "order_key": "string",
        **intakes.SALES_LINE_FIELDS,
    },
)
DELIVERY_FACTS = ModelJob(
    "delivery_fact",
    ("delivery_key",),
    tables.FCT_DELIVERIES,
    intakes.DELIVERIES,
    parents=(ORDERS, COURIERS, DELIVERIES),
    offer_columns={
        "delivery_key": "string",
        "order_key": "string",
        "courier_key": "string",
        "rate": "int",
        "tip_sum": AMOUNT_TYPE,
        "total_sum": AMOUNT_TYPE,
        "pulled_at": "timestamp_ntz",
        "record_id": "bigint",
    },
)

ALL_JOBS = (
    USERS,
    RESTAURANTS,
    TIMESTAMPS,
    PRODUCTS,
    ORDERS,
    COURIERS,
    DELIVERIES,
    SALES_FACTS,
    DELIVERY_FACTS,
)
