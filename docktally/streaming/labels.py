"""Streaming jobs that rate shipping labels and match them to invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docktally.books import Books
from docktally.functions.expressions import with_columns, is_in, select_columns
from docktally.jobs.outputs import Outputs
from docktally.operators import rating, shopping
from docktally.plans.joins import BitmapKeyFilter, skew_join, union_by_name
from docktally.streaming.runner import TriggerConfig, StreamJob, deduplicate_stream

# Number of days in each partition of the arrivals table.
PERIOD_DAYS = 28


def rate_labels(
    books: Books, outputs: Outputs, trigger_config: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Rate each distinct manifest row on arrival and find its cheapest on-time service.

    Later rows for the same label are rated too, because a stream cannot detect conflicts in advance.
    """
    with StreamJob(books, outputs, "label_rating", trigger_config) as job:
        rated_df = rating.rate_shipments(
            deduplicate_stream(job.manifest_rows()), books.card
        )
        shipment_columns = [
            "ship_date",
            "manifest_weight_lb",
            "service",
            "billable_lb",
            "expected_total",
        ]
        plan_df = shopping.build_least_cost_plan(
            rated_df, books.card, keep=shipment_columns
        )
        priced_table = job.outputs.table("priced")
        job.apply_batches(
            plan_df.select(
                "tracking_id", *shipment_columns, "optimal_service", "savings"
            ),
            {priced_table: lambda df: df},
        )
    return priced_table.read()


def _period_index_expr(offset_days: str = "0") -> str:
    return f"int(floor((unix_date(day) + {offset_days}) / {PERIOD_DAYS}))"


def find_match_candidates(
    arrivals_df: DataFrame, batch_df: DataFrame, max_days: int
) -> DataFrame:
    """Return earlier arrivals that may match the batch, pruning partitions outside the match window."""
    lookahead = f"IF(invoice_line_id IS NULL, {max_days}, 0)"
    periods_expr = f"explode(sequence({_period_index_expr(f'{lookahead} - {max_days}')}, {_period_index_expr(lookahead)}))"
    periods = [
        period for (period,) in batch_df.selectExpr(periods_expr).distinct().collect()
    ]  # Only 13 per year
    return BitmapKeyFilter(batch_df, "tracking_id").likely(
        arrivals_df.filter(is_in("period", periods))
    )


def _pairs(lines_df: DataFrame, labels_df: DataFrame, max_days: int) -> DataFrame:
    # A tracking ID has at most one label per calendar day, so only the invoice side can be skewed.
    shipped_df = select_columns(
        labels_df.filter("invoice_line_id IS NULL"), "tracking_id", ship_date="day"
    )
    billed_df = lines_df.filter("invoice_line_id IS NOT NULL")
    joined_df = skew_join(billed_df, shipped_df.hint("merge"), "tracking_id", "inner")
    return joined_df.filter(
        f"datediff(day, ship_date) BETWEEN 0 AND {max_days}"
    ).selectExpr(
        "invoice_line_id",
        "ship_date",
        "tracking_id",
        "carrier",
        "datediff(day, ship_date) AS days_to_invoice",
        "billed_total",
    )


def match_invoices(
    books: Books,
    outputs: Outputs,
    trigger_config: TriggerConfig = TriggerConfig(),
    max_days: int = 60,
) -> DataFrame:
    """Match labels to invoice lines dated within ``max_days`` after shipping, in either arrival order.

    A stream-stream join would put all lines of a hot tracking ID in one state partition. Instead, arrivals
    are stored in a table, and each micro-batch is joined to the partitions within its date range.
    """
    with StreamJob(books, outputs, "invoice_matching", trigger_config) as job:
        pairs_table = job.outputs.table("pairs")
        arrivals_table = job.outputs.table("arrivals", partition_by=["period"])
        labels_df = deduplicate_stream(
            select_columns(job.manifest_rows(), "tracking_id", day="ship_date")
        )
        invoice_columns = (
            "invoice_line_id",
            "tracking_id",
            "carrier",
            "billed_total",
            "invoice_date AS day",
        )
        lines_df = job.invoice_lines(invoice_columns).filter("tracking_id IS NOT NULL")

        def find_new_pairs(batch_df: DataFrame) -> DataFrame:
            if not arrivals_table.exists():
                return _pairs(batch_df, batch_df, max_days)
            candidates_df = find_match_candidates(
                arrivals_table.read(), batch_df, max_days
            )
            new_line_pairs_df = _pairs(
                batch_df, union_by_name(batch_df, candidates_df), max_days
            )
            return union_by_name(
                new_line_pairs_df, _pairs(candidates_df, batch_df, max_days)
            )

        arrivals_df = with_columns(
            union_by_name(labels_df, lines_df), period=_period_index_expr()
        )
        job.apply_batches(
            arrivals_df, {pairs_table: find_new_pairs, arrivals_table: lambda df: df}
        )
    return pairs_table.read()
