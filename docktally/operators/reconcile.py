"""Match invoice lines to shipments and to earlier bills for the same label.

The lines are scanned and shuffled once. A single sort by label and line id is used to drop re-sent copies,
identify the original bill and join to shipments. Hot labels (e.g. a photocopied label billed many times)
are salted within that same shuffle, and their shipment rows are replicated for each salt value (``lane``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.functions import money
from docktally.functions.expressions import with_columns, select_columns
from docktally.operators import intake
from docktally.plans import joins, ranking
from docktally.plans.joins import HotKeys, skew_join, union_by_name
from docktally.plans.staging import partitions_for, stage
from docktally.session import get_shuffle_partitions
from docktally.sources.card import RateCard

# The columns of the rated manifest that the audit compares a line with.
SHIPMENT_FACT_COLUMNS = (
    "client",
    "origin_dc",
    "tier",
    "ship_date",
    "month",
    "zone",
    "mode",
    "manifest_weight_lb",
    "box_cube_in3",
    "billable_lb",
    "is_residential",
    "address_correction",
    "expected_base",
    "expected_accessorials",
    "expected_fuel",
    "expected_total",
    "expected_fuel_pct",
    "promised_days",
    "actual_days",
    "delivered_late",
    "service_guaranteed",
)

# A hot label gets this many salt values per shuffle partition it would fill, so its rows spread evenly.
SALTS_PER_PARTITION = 256

# Sorting this many lines and shipments takes about 250 MB in one task, regardless of input file size.
ROWS_PER_TASK = 800_000

# grouping_id() values for a rollup by label and line id.
_OF_LINE, _OF_LABEL = 0, 1


def select_shipment_facts(shipments: DataFrame) -> DataFrame:
    """Select the rated shipment columns needed to audit an invoice line."""
    return select_columns(
        shipments, "tracking_id", *SHIPMENT_FACT_COLUMNS, service_used="service"
    )


def with_reconciliation_columns(lines: DataFrame, is_duplicate: str) -> DataFrame:
    """Add ``is_duplicate``, ``matched`` and ``variance_usd`` to lines already left-joined to shipment facts."""
    return with_columns(
        lines,
        is_duplicate=is_duplicate,
        matched="service_used IS NOT NULL",
        variance_usd=money.subtract_amounts("billed_total", "expected_total"),
    )


def reconcile_independently(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Reconcile distinct accepted lines without checking for duplicate billing."""
    return with_reconciliation_columns(
        skew_join(lines, select_shipment_facts(shipments), "tracking_id", "left"),
        is_duplicate="false",
    )


@dataclass(frozen=True)
class InvoiceLines:
    """Valid invoice lines, including re-sent copies, with key skew statistics estimated from a sample.

    A label's original bill is its line with the lowest id. For a ``hot`` label, any line with an id above the
    lowest sampled id must be a duplicate, so those lines are distributed across the label's salt values. The
    remaining few hundred get salt 0 and are sorted like those of any other label. The sample therefore
    affects only partitioning, never whether a line is flagged as a duplicate.
    """

    lines: DataFrame
    hot: DataFrame | None
    floods: HotKeys
    partitions: int
    estimated_lines: int

    @classmethod
    def of(cls, invoices: DataFrame, card: RateCard | None = None) -> InvoiceLines:
        """Sample the invoices to detect labels with too many lines for one task and lines with too many copies.

        If ``card`` is given, the invoices are treated as raw and filtered to valid lines.
        """
        # Sample before validating so that skew detection only has to validate the sampled lines.
        lines = invoices
        sampled_lines = invoices.sample(joins.SAMPLE_FRACTION, seed=0)
        if card is not None:
            lines = intake.filter_valid_invoice_lines(lines, card)
            sampled_lines = intake.filter_valid_invoice_lines(sampled_lines, card)
        partitions = partitions_for(invoices)
        max_hot_keys = int(partitions / joins.HOT_KEY_PARTITION_FRACTION)
        sampled_keys = sampled_lines.select("tracking_id", "invoice_line_id")
        agg_exprs = (
            "grouping_id() AS level",
            "count(*) AS sampled",
            "min(invoice_line_id) AS early_id",
        )
        groups = sampled_keys.rollup(*sampled_keys.columns).agg(*map(F.expr, agg_exprs))
        frequent_groups = groups.filter(f"sampled >= {joins.MIN_SAMPLED_ROWS}").orderBy(
            F.desc("sampled")
        )
        top_groups = frequent_groups.limit(1 + 2 * max_hot_keys).collect()

        sample_size = max((group.sampled for group in top_groups), default=0)
        skewed_groups = [
            group for group in top_groups if group.sampled * max_hot_keys >= sample_size
        ]
        hot_labels = [
            {
                "tracking_id": group.tracking_id,
                "early_id": group.early_id,
                "lanes": SALTS_PER_PARTITION
                * partitions
                * group.sampled
                // sample_size,
            }
            for group in skewed_groups
            if group.level == _OF_LABEL and group.tracking_id is not None
        ]
        hot_line_ids = tuple(
            group.invoice_line_id for group in skewed_groups if group.level == _OF_LINE
        )
        hot_labels_df = (
            F.broadcast(
                lines.sparkSession.createDataFrame(pa.Table.from_pylist(hot_labels))
            )
            if hot_labels
            else None
        )
        hot_line_keys = HotKeys("invoice_line_id", hot_line_ids)
        return cls(
            lines,
            hot_labels_df,
            hot_line_keys,
            partitions,
            round(sample_size / joins.SAMPLE_FRACTION),
        ).sized()

    def tasks_needed(self, shipment_count: int) -> int:
        """Return the number of tasks needed to sort the lines and ``shipment_count`` shipments without spilling."""
        return math.ceil((self.estimated_lines + shipment_count) / ROWS_PER_TASK)

    def sized(self, shipment_count: int = 0) -> InvoiceLines:
        """Return a copy with enough partitions for the lines and the shipments they will be joined to."""
        return replace(
            self, partitions=max(self.partitions, self.tasks_needed(shipment_count))
        )

    def including(self, extra_lines: DataFrame) -> InvoiceLines:
        """Return a copy with ``extra_lines`` appended. They must not introduce new hot keys."""
        return replace(self, lines=union_by_name(self.lines, extra_lines))

    def marked(self) -> DataFrame:
        """Return one row per line id, with ``is_duplicate``. Lines without a tracking id are never duplicates."""
        return self._sorted().select(*self.lines.columns, "is_duplicate")

    def reconciled(self, shipments: DataFrame) -> DataFrame:
        """Return one row per line id, with ``is_duplicate``, shipment facts, ``matched`` and ``variance_usd``.

        Carrier and service keep their billed values. Shipment facts are null for unmatched lines.
        """
        facts = select_shipment_facts(shipments)
        join_condition = "label = shipped_label AND tracking_id IS NOT NULL"
        if self.hot is not None:
            explode_salts = "explode(sequence(0L, coalesce(lanes, 0L)))"
            facts = with_columns(
                facts.join(self.hot, "tracking_id", "left"), shipped_lane=explode_salts
            )
            join_condition += " AND lane = shipped_lane"
        shipment_side = facts.withColumnRenamed("tracking_id", "shipped_label").hint(
            "merge"
        )
        joined = self._sorted().join(shipment_side, F.expr(join_condition), "left")
        projected = joined.selectExpr(
            *self.lines.columns, *SHIPMENT_FACT_COLUMNS, "service_used", "is_duplicate"
        )
        return with_reconciliation_columns(projected, "is_duplicate")

    def duplicates(self) -> DataFrame:
        """Return every bill after a label's first, with the original line id and its sequence number for the label."""
        bills = (
            self._sorted()
            .filter("is_duplicate OR is_hot")
            .selectExpr(
                "invoice_line_id",
                "tracking_id",
                "invoice_date",
                "billed_total",
                "is_duplicate",
                "first_in_lane",
            )
        )
        staged = stage(bills, "duplicates")
        duplicate_bills = with_columns(
            staged.filter("is_duplicate"), sort_key="struct(invoice_line_id)"
        )
        numbered = ranking.with_running_sums(
            ranking.bucket_by_range(duplicate_bills), within=["tracking_id"], repeat="1"
        )
        original_expr = "first_in_lane"
        if self.hot is not None:
            originals = select_columns(
                staged.filter("NOT is_duplicate"),
                "tracking_id",
                first_of_all="first_in_lane",
            )
            numbered = numbered.join(
                F.broadcast(originals), "tracking_id", "left"
            )  # Broadcasts one row per hot label
            original_expr = "coalesce(first_of_all, first_in_lane)"
        return select_columns(
            numbered,
            "invoice_line_id",
            "tracking_id",
            original_line_id=f"{original_expr}.invoice_line_id",
            bill_number="repeat + 1",
            days_after_original=f"datediff(invoice_date, {original_expr}.invoice_date)",
            billed_total="billed_total",
        )

    def _sorted(self) -> DataFrame:
        lines = self.floods.route(self.lines, lambda df: df, DataFrame.distinct)
        # Give each line without a tracking id a synthetic label to avoid skew on the null key.
        lines = with_columns(
            lines,
            label="coalesce(tracking_id, concat('line ', invoice_line_id))",
            is_hot="false",
        )
        partition_keys = ["label"]
        if self.hot is not None:
            partition_keys.append("lane")
            salt_expr = "IF(invoice_line_id > early_id, 1 + pmod(xxhash64(invoice_line_id), lanes), 0)"
            lines = with_columns(
                lines.join(self.hot, "tracking_id", "left"),
                lane=salt_expr,
                is_hot="lanes IS NOT NULL",
            )
        # Repartition explicitly: a hot label's lines compress so well that AQE would coalesce them into very
        # few partitions, and it never adds partitions when there are too many lines to sort in memory.
        if self.hot is not None or self.partitions > get_shuffle_partitions(
            lines.sparkSession
        ):
            lines = lines.repartition(self.partitions, *partition_keys)
        window_spec = (
            f"PARTITION BY {', '.join(partition_keys)} ORDER BY invoice_line_id"
        )

        def first_value_expr(column: str) -> str:
            value_if_tracked = f"IF(tracking_id IS NULL, NULL, {column})"
            return f"first({value_if_tracked}, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"

        windowed = with_columns(
            lines,
            resent=f"invoice_line_id <=> lag(invoice_line_id) OVER ({window_spec})",
            first_id=first_value_expr("invoice_line_id"),
            first_date=first_value_expr("invoice_date"),
        )
        is_after_original = "invoice_line_id > first_id" + (
            "" if self.hot is None else " OR lane > 0"
        )
        return with_columns(
            windowed.filter("NOT resent"),
            is_duplicate=f"tracking_id IS NOT NULL AND ({is_after_original})",
            first_in_lane="struct(first_id AS invoice_line_id, first_date AS invoice_date)",
        )


def reconcile(invoices: DataFrame, shipments: DataFrame, card: RateCard) -> DataFrame:
    """Validate and deduplicate raw invoices and match them to rated shipments; see ``InvoiceLines.reconciled``."""
    return (
        InvoiceLines.of(invoices, card).sized(shipments.count()).reconciled(shipments)
    )
