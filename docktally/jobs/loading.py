"""Write the rows that pass intake validation, and quarantine rejected rows intact with their status."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from docktally.books import Books
from docktally.jobs.outputs import Outputs
from docktally.operators import audit, divisors, intake
from docktally.operators.audit import Audit
from docktally.operators.reconcile import SHIPMENT_FACT_COLUMNS
from docktally.plans.concurrency import run_concurrently
from docktally.session import temporarily
from docktally.sources.schemas import INVOICES
from docktally.sources.tables import PARQUET, FileFormat, Table

# The tables needed to reload the rated shipments, the accepted lines and the audit.
STORED_BOOKS = (
    "rated_manifest",
    "accepted_lines",
    "screened_lines",
    "divisor_plateaus",
)

# A stored audit contains the invoice line columns, the shipment fact columns and the audit results.
_AUDITED_COLUMNS = tuple(
    dict.fromkeys(
        (
            *INVOICES.columns,
            "service_used",
            *SHIPMENT_FACT_COLUMNS,
            *audit.AUDIT_COLUMNS,
        )
    )
)

# Enough writers for every month partition plus the null partition. Each buffers one row group in memory.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_SMALL_ROW_GROUPS = PARQUET._replace(write_options={"parquet.block.size": 16 << 20})


class IngestResult(NamedTuple):
    """The deduplicated rows of an input, read back from its accepted and quarantine tables."""

    accepted: DataFrame
    rejected: DataFrame


def quarantine_manifest(books: Books, outputs: Outputs) -> DataFrame:
    """Write the manifest rows that cannot be rated to the quarantine table."""
    return outputs.table("quarantine/manifest").replace(
        books.labels.rejected(books.card)
    )


def quarantine_invoices(books: Books, outputs: Outputs) -> DataFrame:
    """Write the invoice lines that cannot be audited to the quarantine table."""
    rejected_df = intake.get_rejected_invoice_lines(books.invoices, books.card)
    return outputs.table("quarantine/invoices").replace(rejected_df)


def load_manifest(books: Books, outputs: Outputs) -> IngestResult:
    """Sort the manifest into ``accepted_shipments`` and ``quarantine/manifest``."""
    accepted_df = books.accepted
    return IngestResult(
        *run_concurrently(
            books.spark,
            lambda: outputs.table("accepted_shipments").replace(accepted_df),
            lambda: quarantine_manifest(books, outputs),
        )
    )


def _large_table(
    outputs: Outputs,
    name: str,
    partition_by: tuple[str, ...] = (),
    file_format: FileFormat = PARQUET,
) -> Table:
    """Return a table for shipment- or line-level data. Defaults to Zstandard, a third smaller than Snappy."""
    codec = (
        outputs.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
    compressed_format = file_format._replace(
        write_options={**file_format.write_options, "compression": codec}
    )
    return Table(
        outputs.spark,
        f"{outputs.folder}/{name}",
        partition_by=partition_by,
        file_format=compressed_format,
    )


def load_invoices(books: Books, outputs: Outputs) -> IngestResult:
    """Sort the invoice lines into ``accepted_lines`` and ``quarantine/invoices``."""
    accepted_df = intake.accepted_lines(books.invoices, books.card)
    return IngestResult(
        *run_concurrently(
            books.spark,
            lambda: _large_table(outputs, "accepted_lines").replace(accepted_df),
            lambda: quarantine_invoices(books, outputs),
        )
    )


def _write_partitioned_by_month(
    outputs: Outputs, name: str, df: DataFrame
) -> DataFrame:
    """Write a table partitioned by month, using concurrent writers to avoid a full sort in each task."""
    spark = df.sparkSession
    table = _large_table(outputs, name, ("month",), _SMALL_ROW_GROUPS)
    default_conf = {
        key: value
        for key, value in _CONCURRENT_WRITER_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with temporarily(spark, default_conf):
        return table.replace(df)


def store_rated_manifest(books: Books, outputs: Outputs) -> DataFrame:
    """Write ``rated_manifest`` partitioned by month, and point ``books.shipments`` at the stored table."""
    books.card.require()
    books.shipments = _write_partitioned_by_month(
        outputs, "rated_manifest", books.shipments
    )
    return books.shipments


def store_accepted_lines(books: Books, outputs: Outputs) -> DataFrame:
    """Load the invoices, and point ``books.invoices`` at the stored accepted lines."""
    books.invoices = load_invoices(books, outputs).accepted.drop("copies")
    books.require("bills")
    return books.invoices


def build_audited_lines(screened_df: DataFrame, divisors_df: DataFrame) -> DataFrame:
    """Rebuild the audited lines from the two stored tables. This is a projection, so filters push down."""
    return audit.attribute_weight_errors(screened_df, divisors_df).select(
        *_AUDITED_COLUMNS
    )


def store_audit(books: Books, outputs: Outputs) -> DataFrame:
    """Write ``screened_lines`` partitioned by ship month, and the ``divisor_plateaus`` learned from them."""
    first_pass_df = books.screened.select(
        *dict.fromkeys((*_AUDITED_COLUMNS, *audit.EVIDENCE_COLUMNS))
    )
    screened_df = _write_partitioned_by_month(
        outputs, "screened_lines", first_pass_df.drop(*audit.ATTRIBUTED_COLUMNS)
    )
    divisors_df = divisors.learn_divisors(screened_df, books.rules)
    outputs.table("divisor_plateaus").replace(divisors_df.coalesce(1))
    return build_audited_lines(screened_df, divisors_df)


def run_audit(books: Books, outputs: Outputs) -> Audit:
    """Audit all invoices, and write both quarantine tables and ``learned_divisors``."""
    books.require("bills", "labels")
    books.card.require()
    (audited_df, divisors_df), *_ = run_concurrently(
        books.spark,
        books.audit,
        lambda: quarantine_manifest(books, outputs),
        lambda: quarantine_invoices(books, outputs),
    )
    return Audit(
        audited_df,
        outputs.table("learned_divisors").replace(divisors_df.drop("plateau")),
    )
