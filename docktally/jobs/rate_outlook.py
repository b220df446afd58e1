"""Publish the cost impact of an announced rate change or a proposed tariff."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from docktally.books import Books
from docktally.config import NEXT_YEAR_RATE_CHANGE, RateChange
from docktally.jobs.outputs import Outputs
from docktally.operators import rate_change
from docktally.plans.concurrency import run_concurrently
from docktally.plans.staging import materialize_summary, stage
from docktally.sources.prices import PriceList


class RateOutlook(NamedTuple):
    """Cost increase by pricing lever, in total and per shipment, read back from the written outputs."""

    levers: DataFrame
    summary: DataFrame
    detail: DataFrame


def publish_rate_change(
    books: Books, outputs: Outputs, change: RateChange = NEXT_YEAR_RATE_CHANGE
) -> RateOutlook:
    """Write the lever impact and summary reports, and a table of repriced shipments."""
    shipments_df = stage(
        books.shipments.selectExpr(*rate_change.REPRICED_COLUMNS), "shipments"
    )
    per_shipment_df = rate_change.change_detail(shipments_df, books.card, change)
    spend_df, detail_df = run_concurrently(
        books.spark,
        lambda: materialize_summary(
            rate_change.repriced_spend(shipments_df, books.card, change)
        ),
        lambda: outputs.table("rate_change_detail").replace(per_shipment_df),
    )
    return RateOutlook(
        outputs.report("rate_change_levers").replace(
            rate_change.lever_impacts(spend_df)
        ),
        outputs.report("rate_change_summary").replace(
            rate_change.change_summary(spend_df, change)
        ),
        detail_df,
    )


class ProposalImpact(NamedTuple):
    """Cost of a proposed tariff per shipment and per service, read back from the written outputs."""

    detail: DataFrame
    by_service: DataFrame


def publish_proposal(
    books: Books, outputs: Outputs, prices_df: DataFrame, divisors: Mapping[str, int]
) -> ProposalImpact:
    """Reprice shipments with the given prices and divisors, and write a detail table and a per-service report."""
    per_shipment_df = rate_change.proposal_detail(
        books.shipments, books.card, PriceList(prices_df), divisors
    )
    detail_df = outputs.table("proposed_tariff_detail").replace(per_shipment_df)
    by_service_df = rate_change.proposal_by_service(detail_df).orderBy("service")
    return ProposalImpact(
        detail_df, outputs.report("proposed_tariff_by_service").replace(by_service_df)
    )
