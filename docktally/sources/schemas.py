"""Declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Schema:
    """The name, column types and optional columns of an input table."""

    table: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


MANIFEST = Schema(
    "shipment_manifest",
    {
        "tracking_id": "string",
        "ship_date": "date",
        "client": "string",
        "origin_dc": "string",
        "tier": "string",
        "zone": "int",
        "service": "string",
        "manifest_weight_lb": "double",
        "length_in": "double",
        "width_in": "double",
        "height_in": "double",
        "box_id": "string",
        "item_cube_in3": "double",
        "is_residential": "boolean",
        "das_type": "int",
        "address_correction": "boolean",
        "actual_days": "int",
    },
)

INVOICES = Schema(
    "invoice_lines",
    {
        "invoice_line_id": "bigint",
        "tracking_id": "string",
        "invoice_date": "date",
        "carrier": "string",
        "service": "string",
        "zone_billed": "int",
        "billed_weight_lb": "double",
        "billed_base": "double",
        "billed_accessorials": "double",
        "billed_fuel": "double",
        "billed_total": "double",
        "billed_residential": "int",
        "billed_address_correction": "int",
        "billed_peak": "int",
        "shipped_scan": "boolean",
        "error_label": "string",
    },
    optional=("error_label",),
)

AMENDMENTS = Schema(
    "manifest_amendments",
    {
        "amendment_id": "bigint",
        "amended_at": "timestamp",
        "is_void": "boolean",
        **MANIFEST.columns,
    },
)

SERVICES = Schema(
    "carrier_services",
    {
        "service": "string",
        "service_ord": "int",
        "carrier": "string",
        "mode": "string",
        "min_zone": "int",
        "max_zone": "int",
        "max_weight": "int",
        "dim_divisor": "int",
        "rate_a": "double",
        "rate_b": "double",
        "rate_c": "double",
        "rate_d": "double",
    },
)

TRANSIT = Schema(
    "transit_times", {"service": "string", "zone": "int", "transit_days": "int"}
)
FUEL = Schema("fuel_rates", {"mode": "string", "month": "int", "fuel_pct": "double"})
DISCOUNTS = Schema(
    "discount_tiers", {"tier": "string", "mode": "string", "discount_pct": "double"}
)

BOXES = Schema(
    "box_catalog",
    {
        "box_id": "string",
        "length_in": "double",
        "width_in": "double",
        "height_in": "double",
    },
)
BOX_CANDIDATES = Schema("box_candidates", BOXES.columns)

SCENARIOS = Schema(
    "rate_scenarios",
    {
        "scenario": "string",
        "ground_uplift": "double",
        "air_uplift": "double",
        "postal_uplift": "double",
        "fee_uplift": "double",
        "fuel_shift": "double",
        "ground_divisor": "int",
    },
    optional=("ground_divisor",),
)

PRICES = Schema(
    "published_prices",
    {
        "service": "string",
        "zone": "int",
        "weight_lb": "int",
        "published_base": "double",
    },
)
