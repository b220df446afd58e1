"""A synthetic rate card and builders for small test manifests and invoices."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docktally.operators import rating
from docktally.sources import schemas
from docktally.sources.card import Box, RateCard

# TWIN has the same rates as ROAD, and METRO has too few candidate divisors below its current one.
SERVICES = [
    ("GROUND", 10, "Quillon", "Ground", 2, 8, 70, 140, 10.0, 1.0, 0.5, 0.1),
    ("EXPRESS", 20, "Quillon", "Air", 2, 8, 60, 130, 20.0, 2.0, 1.0, 0.2),
    ("TWIN", 45, "O'Twin \\ Co", "Ground", 2, 8, 70, 150, 8.0, 1.0, 0.7, 0.1),
    ("ROAD", 30, "Brambleway", "Ground", 2, 8, 70, 150, 8.0, 1.0, 0.7, 0.1),
    ("POST", 50, "Tessery", "Postal", 2, 8, 10, 170, 6.0, 0.5, 0.4, 0.05),
    ("NEAR", 60, "Vantrel", "Ground", 2, 4, 50, 160, 6.5, 1.0, 0.4, 0.1),
    ("METRO", 70, "Oxlip", "Ground", 2, 3, 25, 103, 5.0, 1.5, 0.6, 0.1),
]
TRANSIT_DAYS_FROM_ZONE_2 = {
    "GROUND": [2, 2, 3, 3, 4, 4, 5],
    "EXPRESS": [2, 2, 2, 2, 2, 2, 2],
    "ROAD": [2, 2, 3, 4, 4, 5, 5],
    "TWIN": [2, 2, 3, 3, 4, 5, 5],
    "POST": [2, 3, 4, 5, 6, 7, 8],
    "NEAR": [1, 2, 2],
    "METRO": [1, 1],
}
DISCOUNTS = [
    ("LIST", "Ground", 0.0),
    ("LIST", "Air", 0.0),
    ("LIST", "Postal", 0.0),
    ("KEY", "Ground", 0.4),
    ("KEY", "Air", 0.25),
    ("KEY", "Postal", 0.05),
]
JUNE_FUEL_RATES = {"Ground": 0.1, "Air": 0.2, "Postal": 0.0}
BOXES = [
    Box("S", 5.0, 5.0, 4.0),
    Box("M2", 20.0, 10.0, 5.0),
    Box("M1", 10.0, 10.0, 10.0),
    Box("TUBE", 50.0, 6.0, 6.0),
    Box("L", 20.0, 20.0, 10.0),
]
BOX_CANDIDATES = [
    Box("N1", 10.0, 6.0, 5.0),
    Box("N2", 10.0, 10.0, 6.0),
    Box("A-CUBE", 15.0, 12.0, 10.0),
    Box("XL", 20.0, 20.0, 15.0),
]
SCENARIOS = [
    ("flat", 0.0, 0.0, 0.0, 0.0, 0.0, None),
    ("it's steep", 0.08, 0.09, 0.07, 0.12, 0.015, 120),
    ("rebid", -0.03, -0.02, 0.01, 0.02, -0.02, 180),
]

LABEL_FORMAT = "N%09d"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_shipment(
    tracking_id: str | None = "A", sides: tuple = (10, 8, 6), **overrides
) -> dict:
    """Build a default shipment (10 lb, commercial address, zone 5, list price) with optional overrides."""
    return {
        "tracking_id": tracking_id,
        "ship_date": date(2025, 6, 10),
        "client": "Acme",
        "origin_dc": "North",
        "tier": "LIST",
        "zone": 5,
        "service": "GROUND",
        "manifest_weight_lb": 10.0,
        **dict(zip(("length_in", "width_in", "height_in"), sides)),
        "box_id": None,
        "item_cube_in3": None,
        "is_residential": False,
        "das_type": 0,
        "address_correction": False,
        "actual_days": 1,
        **overrides,
    }


def make_invoice_line(rated: Mapping | Row, line_id: int, **overrides) -> dict:
    """Build a correctly billed invoice line for a rated shipment, with optional overrides."""
    return {
        "invoice_line_id": line_id,
        "tracking_id": rated["tracking_id"],
        "invoice_date": rated["ship_date"] + timedelta(days=5),
        "carrier": rated["carrier"],
        "service": rated["service"],
        "zone_billed": rated["zone"],
        "billed_weight_lb": float(rated["billable_lb"]),
        "billed_base": rated["expected_base"],
        "billed_accessorials": rated["expected_accessorials"],
        "billed_fuel": rated["expected_fuel"],
        "billed_total": rated["expected_total"],
        "billed_residential": int(rated["is_residential"]),
        "billed_address_correction": int(rated["expected_addr"] > 0),
        "billed_peak": int(rated["expected_peak"] > 0),
        "shipped_scan": True,
        "error_label": None,
        **overrides,
    }


def table(schema: schemas.Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the given schema from mappings or tuples in column order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.columns, row))
        for row in rows
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.columns.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def manifest(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(table(schemas.MANIFEST, rows))


def label(number: int) -> str:
    return LABEL_FORMAT % number


def make_numbered_manifest(
    spark: SparkSession, num_rows: int, number_expr: str = "id"
) -> DataFrame:
    """Build default shipments for many clients, numbering tracking IDs by a SQL expression over ``id``."""
    defaults = {name: F.lit(value) for name, value in make_shipment().items()}
    overrides = {
        "tracking_id": F.format_string(LABEL_FORMAT, F.expr(number_expr)),
        "client": F.expr(number_expr) % 997,
    }
    columns = (
        (defaults | overrides)[name].cast(dtype).alias(name)
        for name, dtype in schemas.MANIFEST.columns.items()
    )
    return spark.range(num_rows, numPartitions=4).select(*columns)


def invoices(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(table(schemas.INVOICES, rows))


def make_rated_shipments(
    spark: SparkSession, card: RateCard, rows: Iterable[Mapping]
) -> DataFrame:
    return rating.rate_shipments(manifest(spark, rows), card)


def collect_by_key(df: DataFrame, key: str = "tracking_id") -> dict[object, Row]:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def write_input_tables(
    input_dir: Path, shipments=(), invoice_lines=(), amendments=()
) -> str:
    """Write the synthetic rate card and the given rows to ``input_dir`` as Parquet tables."""
    tables = [
        (schemas.MANIFEST, shipments),
        (schemas.INVOICES, invoice_lines),
        (schemas.AMENDMENTS, amendments),
        (schemas.SERVICES, SERVICES),
        (schemas.DISCOUNTS, DISCOUNTS),
        (schemas.BOXES, BOXES),
        (schemas.BOX_CANDIDATES, BOX_CANDIDATES),
        (schemas.SCENARIOS, SCENARIOS),
        (
            schemas.TRANSIT,
            [
                (s, zone, n)
                for s, days in TRANSIT_DAYS_FROM_ZONE_2.items()
                for zone, n in enumerate(days, 2)
            ],
        ),
        (
            schemas.FUEL,
            [
                (mode, month, round(pct * (1 + (month - 6) / 50), 4))
                for mode, pct in JUNE_FUEL_RATES.items()
                for month in range(1, 13)
            ],
        ),
    ]
    input_dir.mkdir(exist_ok=True)
    for schema, rows in tables:
        pq.write_table(table(schema, rows), input_dir / f"{schema.table}.parquet")
    return str(input_dir)
