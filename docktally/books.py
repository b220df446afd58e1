"""Lazy access to a shipper's input tables and the derived tables that most jobs depend on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from docktally.config import AuditRules
from docktally.operators import audit, intake, rating, reconcile
from docktally.plans.concurrency import run_concurrently
from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import stage
from docktally.session import get_shuffle_partitions
from docktally.sources import schemas
from docktally.sources.card import Box, RateCard, read_boxes
from docktally.sources.readers import read_table


class Books:
    """The manifest, invoices and contract in an input folder. Each table is loaded on first access.

    Pass ``card`` to override the fees, limits or prices in the folder's rate card.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        card: RateCard | None = None,
        rules: AuditRules = AuditRules(),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self._card = card

    def require(self, *input_names: str) -> None:
        """Load the named inputs eagerly, so a missing one fails the job before anything is written."""
        if unloaded := [name for name in input_names if name not in vars(self)]:
            run_concurrently(
                self.spark, *(partial(getattr, self, name) for name in unloaded)
            )

    def with_staged_intake(self) -> Books:
        """Materialize the accepted shipments, for jobs that scan them multiple times."""
        self.accepted = stage(self.accepted, "accepted")
        return self

    def only_for(self, invoices: DataFrame) -> Books:
        """Return ``Books`` for a subset of stored lines, with the manifest prefiltered by tracking id."""
        subset = Books(self.spark, self.folder, self.card, self.rules)
        subset.invoices = invoices
        source_attr = "shipments" if "shipments" in vars(self) else "manifest"
        setattr(
            subset,
            source_attr,
            BitmapKeyFilter(invoices, "tracking_id").likely(getattr(self, source_attr)),
        )
        return subset

    @cached_property
    def card(self) -> RateCard:
        """The contract rate card."""
        return self._card or RateCard.read(self.spark, self.folder)

    @cached_property
    def boxes(self) -> list[Box]:
        """The box sizes in stock."""
        return read_boxes(self.spark, self.folder)

    @cached_property
    def manifest(self) -> DataFrame:
        """The raw manifest."""
        return read_table(self.spark, self.folder, schemas.MANIFEST)

    @cached_property
    def invoices(self) -> DataFrame:
        """The raw invoice lines."""
        return read_table(self.spark, self.folder, schemas.INVOICES)

    @cached_property
    def labels(self) -> intake.ManifestDeduplicator:
        """The deduplicated manifest, with conflicting rows identified."""
        return intake.ManifestDeduplicator(self.manifest)

    @cached_property
    def accepted(self) -> DataFrame:
        """The manifest rows that can be rated, one per tracking id."""
        self.require("labels", "card")
        return self.labels.accepted(self.card)

    @cached_property
    def parcels(self) -> DataFrame:
        """Accepted shipments enriched with rating inputs, the service used and its contract terms."""
        return rating.resolve_service(self.accepted, self.card)

    @cached_property
    def shipments(self) -> DataFrame:
        """The rated manifest. Assign a persisted copy to make downstream tables read from it instead."""
        return rating.rate_shipments(self.accepted, self.card)

    @cached_property
    def most_shipments(self) -> int:
        """An upper bound on the shipment count, computed without running intake or rating."""
        has_only_rated = "shipments" in vars(self) and "manifest" not in vars(self)
        return (self.shipments if has_only_rated else self.manifest).count()

    @cached_property
    def bills(self) -> reconcile.InvoiceLines:
        """The valid invoice lines, ready to be sorted by tracking id."""
        self.require("invoices", "card")
        return reconcile.InvoiceLines.of(self.invoices, self.card)

    @cached_property
    def reconciled(self) -> DataFrame:
        """Accepted invoice lines joined to their rated shipments, with duplicates flagged."""
        self.require("bills", "most_shipments")
        num_partitions = get_shuffle_partitions(self.spark)
        needs_more_partitions = (
            self.bills.tasks_needed(self.most_shipments) > num_partitions
        )
        if needs_more_partitions or {"accepted", "shipments"} & vars(self).keys():
            return self.bills.sized(self.most_shipments).reconciled(self.shipments)
        # The join already shuffles all shipments by tracking id. When the session has enough shuffle
        # partitions for the join, deduplication can reuse that shuffle.
        accepted_df = intake.filter_valid_manifest_rows(
            intake.deduplicate_manifest(self.manifest), self.card
        )
        invoice_lines = replace(self.bills, partitions=num_partitions)
        return invoice_lines.reconciled(rating.rate_shipments(accepted_df, self.card))

    @cached_property
    def screened(self) -> DataFrame:
        """The first audit pass. All amounts are final, but overbilled weights have no cause assigned yet."""
        return audit.screen_invoice_lines(self.reconciled, self.card, self.rules)

    def audit(
        self, columns: Sequence[str] = audit.AUDIT_COLUMNS, where: str = "true"
    ) -> audit.Audit:
        """Run the full audit. See ``operators.audit.audit`` for the arguments."""
        return audit.audit(self.screened, self.rules, columns, where)
