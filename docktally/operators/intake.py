"""Validate and deduplicate manifest rows for rating and invoice lines for auditing.

Strings are compared exactly, without trimming, case folding or normalization.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from docktally.config import ZONES
from docktally.functions.expressions import (
    constant,
    with_columns,
    case_when,
    is_in,
    select_columns,
    aggregate_by,
)
from docktally.functions.parcel import DIMENSION_COLUMNS
from docktally.plans.joins import BitmapKeyFilter, skew_join
from docktally.plans.staging import estimate_size_bytes, stage
from docktally.sources.card import RateCard
from docktally.sources.schemas import INVOICES, MANIFEST

IS_ACCEPTED = "status = 'accepted'"

# Below this size (about a million rows), launching an extra job takes longer than shuffling every row.
MIN_BYTES_FOR_LABEL_PASS = 16 << 20
# At this many labels, the key filter's bitmap is half full.
MAX_REPEATED_LABELS = 46_000_000

_NULLABLE_MANIFEST_COLUMNS = (
    "client",
    "origin_dc",
    "box_id",
    "item_cube_in3",
    "actual_days",
)
_MEASUREMENT_COLUMNS = ("manifest_weight_lb", *DIMENSION_COLUMNS, "item_cube_in3")

_NULLABLE_INVOICE_COLUMNS = ("tracking_id", "zone_billed", "error_label")
_AMOUNT_COLUMNS = (
    "billed_weight_lb",
    "billed_base",
    "billed_accessorials",
    "billed_fuel",
    "billed_total",
)
_FEE_FLAG_COLUMNS = ("billed_residential", "billed_address_correction", "billed_peak")

# Spark orders NaN above infinity, so this catches both.
_NOT_FINITE = ">= double('Infinity')"


def _any_null_expr(columns: Iterable[str], but: Collection[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns if column not in but)


def manifest_status_expr(card: RateCard) -> str:
    """Build the row-level manifest status expression: missing_value, bad_measure, unknown_code or accepted."""
    allowed_values = {
        "service": card.service_names,
        "tier": card.tiers,
        "zone": ZONES,
        "das_type": range(len(card.fees.das_by_type)),
    }
    rejection_cases = [
        (
            _any_null_expr(MANIFEST.columns, but=_NULLABLE_MANIFEST_COLUMNS),
            "'missing_value'",
        ),
        (
            " OR ".join(
                f"{name} <= 0 OR {name} {_NOT_FINITE}" for name in _MEASUREMENT_COLUMNS
            ),
            "'bad_measure'",
        ),
        (
            " OR ".join(
                f"NOT {is_in(*constraint)}" for constraint in allowed_values.items()
            ),
            "'unknown_code'",
        ),
    ]
    return case_when(rejection_cases, "'accepted'")


def filter_valid_manifest_rows(manifest: DataFrame, card: RateCard) -> DataFrame:
    """Return the manifest rows that pass row-level validation. Requires no shuffle."""
    return manifest.filter(f"{manifest_status_expr(card)} = 'accepted'")


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Return one row per label with a ``copies`` count. If a label's rows conflict, its other columns are null.

    A label's rows are identical if and only if their min equals their max. Both support partial aggregation,
    so a single shuffle removes duplicates and detects conflicts, however often a label repeats.
    """
    row_struct = (
        "struct("
        + ", ".join(name for name in MANIFEST.columns if name != "tracking_id")
        + ")"
    )
    rows = select_columns(
        manifest.filter("tracking_id IS NOT NULL"), "tracking_id", row=row_struct
    )
    row_if_identical = "IF(min(row) = max(row), min(row), NULL)"
    deduplicated = aggregate_by(
        rows, ["tracking_id"], agreed=row_if_identical, copies="count(*)"
    )
    return deduplicated.selectExpr("tracking_id", "agreed.*", "copies")


class ManifestDeduplicator:
    """Deduplicate a manifest by comparing only the rows whose label occurs more than once.

    Repeated labels are found with a hash aggregate on an 8-byte hash of each label and staged for reuse by
    later plans. All other rows pass through without a shuffle, preserving export order. If the manifest is
    very small or too many labels repeat to broadcast, all rows are compared instead, with the same results.
    """

    def __init__(self, manifest: DataFrame) -> None:
        self._rows = rows = select_columns(
            manifest, *MANIFEST.columns, hashed="xxhash64(tracking_id)"
        )
        is_small = estimate_size_bytes(manifest) < MIN_BYTES_FOR_LABEL_PASS
        if is_small or self._repeated.count() > MAX_REPEATED_LABELS:
            self.merged = deduplicate_manifest(manifest)
        else:
            duplicate_filter = BitmapKeyFilter(self._repeated, "hashed")
            unique_rows = duplicate_filter.unlikely(rows).filter(
                "tracking_id IS NOT NULL"
            )
            deduplicated = deduplicate_manifest(duplicate_filter.likely(rows))
            self.merged = select_columns(
                unique_rows, *MANIFEST.columns, copies="1L"
            ).union(deduplicated)

    @cached_property
    def _repeated(self) -> DataFrame:
        return stage(
            self._rows.groupBy("hashed").count().filter("count > 1"), "repeated-labels"
        )

    def accepted(self, card: RateCard) -> DataFrame:
        """Return one row per label whose rows are all valid and identical, with their count in ``copies``."""
        return filter_valid_manifest_rows(self.merged, card)

    def rejected(self, card: RateCard) -> DataFrame:
        """Return the distinct rows that were not accepted, with ``copies`` and ``status``.

        An otherwise valid row that shares its label with a different row gets the status conflicting_key.
        """
        status_expr = manifest_status_expr(card)
        repeated_rows = BitmapKeyFilter(self._repeated, "hashed").only(
            filter_valid_manifest_rows(self._rows, card)
        )
        candidates = repeated_rows.unionByName(
            self._rows.filter(f"{status_expr} <> 'accepted'")
        )
        distinct_rows = stage(
            aggregate_by(candidates, list(MANIFEST.columns), copies="count(*)"),
            "suspect-rows",
        )
        conflict_flags = aggregate_by(
            distinct_rows, ["tracking_id"], in_conflict="count(*) > 1"
        )
        flagged_rows = skew_join(
            distinct_rows, conflict_flags.filter("in_conflict"), "tracking_id", "left"
        )
        rejected_rows = (
            with_columns(flagged_rows, status=status_expr)
            .filter(f"in_conflict OR NOT {IS_ACCEPTED}")
            .drop("in_conflict")
        )
        return with_columns(
            rejected_rows, status=f"IF({IS_ACCEPTED}, 'conflicting_key', status)"
        )


def invoice_status_expr(card: RateCard) -> str:
    """Build the invoice line status expression: missing_value, bad_amount (e.g. a credit), unknown_code or accepted."""
    carrier_cases = [
        (f"service = {constant(s.service)}", constant(s.carrier)) for s in card.services
    ]
    has_invalid_flag = " OR ".join(
        f"{name} NOT IN (0, 1)" for name in _FEE_FLAG_COLUMNS
    )
    rejection_cases = [
        (
            _any_null_expr(INVOICES.columns, but=_NULLABLE_INVOICE_COLUMNS),
            "'missing_value'",
        ),
        (
            " OR ".join(
                f"{name} < 0 OR {name} {_NOT_FINITE}" for name in _AMOUNT_COLUMNS
            ),
            "'bad_amount'",
        ),
        (
            f"carrier IS DISTINCT FROM {case_when(carrier_cases, 'NULL')} OR {has_invalid_flag}",
            "'unknown_code'",
        ),
    ]
    return case_when(rejection_cases, "'accepted'")


def filter_valid_invoice_lines(invoices: DataFrame, card: RateCard) -> DataFrame:
    """Return the valid invoice lines, including re-sent copies. Requires no shuffle."""
    return invoices.filter(f"{invoice_status_expr(card)} = 'accepted'")


def accepted_lines(
    invoices: DataFrame,
    card: RateCard,
    columns: Iterable[str] = tuple(INVOICES.columns),
) -> DataFrame:
    """Return ``columns`` for the valid lines, deduplicated by line id, with the occurrence count in ``copies``.

    Unless the input is very small, only the line ids and the rows with repeated ids are shuffled.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        # Rows that share a line id are identical, so it is safe to keep any one of them.
        return aggregate_by(
            rows, ["invoice_line_id"], line="first(line)", copies="count(*)"
        )

    value_columns = ", ".join(name for name in columns if name != "invoice_line_id")
    lines = select_columns(
        filter_valid_invoice_lines(invoices, card),
        "invoice_line_id",
        line=f"struct({value_columns})",
    )
    if estimate_size_bytes(invoices) < MIN_BYTES_FOR_LABEL_PASS:
        deduplicated = deduplicate(lines)
    else:
        repeated_ids = stage(
            invoices.groupBy("invoice_line_id").count().filter("count > 1"),
            "repeated-lines",
        )
        duplicate_filter = BitmapKeyFilter(repeated_ids, "invoice_line_id")
        deduplicated = with_columns(
            duplicate_filter.unlikely(lines), copies="1L"
        ).union(deduplicate(duplicate_filter.likely(lines)))
    return deduplicated.selectExpr("invoice_line_id", "line.*", "copies")


def get_rejected_invoice_lines(invoices: DataFrame, card: RateCard) -> DataFrame:
    """Return the distinct invoice lines that fail validation, with ``status`` and ``copies``."""
    rejected = with_columns(invoices, status=invoice_status_expr(card)).filter(
        f"NOT {IS_ACCEPTED}"
    )
    return aggregate_by(rejected, [*INVOICES.columns, "status"], copies="count(*)")
