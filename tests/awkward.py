"""Synthetic input tables with the skew, duplicates and invalid values that the jobs must handle.

A third of the shipments are identical parcels for one client. One tracking ID has thousands of conflicting
rows, one row has thousands of duplicates, and one hot tracking ID accounts for a third of all invoice
lines. All names and corrupt values are made up for the tests.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from docktally.sources.schemas import INVOICES, MANIFEST
from tests import samples
from tests.comparison import get_expected_result

NUM_SHIPMENTS = 2400
HOT_KEY_ROWS = 7000
HOT_TRACKING_ID = "L00001"

CLIENTS = [
    "Acme",
    "acme",
    " Acme ",
    "",
    None,
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f4e6 Crates",
    "\uffee",
    'The "Q", Ltd',
    "back\\slash\\",
    "two\nlines",
    "car\rriage\r\nreturn",
    "null",
    "x" * 1100,
]
SIDES = [
    (5, 5, 4),
    (10, 10, 10),
    (5, 20, 10),
    (20, 20, 10),
    (17, 13, 9),
    (14, 14, 14),
    (23, 19, 16),
    (48, 6, 6),
    (6, 50, 6),
    (22, 16, 2),
    (30, 30, 7.5),
    (31, 31, 3),
    (45, 15, 15),
    (40, 30, 30),
]
WEIGHTS = [0.3, 1.0, 2.01, 4.0, 5.0, 5.01, 10.0, 20.0, 25.5, 50.0, 50.01, 71.5]
PEAK_SEASON_BOUNDARIES = [
    date(2025, 10, 14),
    date(2025, 10, 15),
    date(2025, 1, 15),
    date(2025, 1, 16),
]

MANIFEST_CORRUPTIONS = [
    *({name: None} for name in MANIFEST.columns),
    *(
        {"manifest_weight_lb": weight}
        for weight in (0.0, -0.0, -1.0, math.nan, math.inf)
    ),
    {"height_in": math.nan},
    {"item_cube_in3": 0.0},
    {"item_cube_in3": -math.inf},
    {"zone": 1},
    {"zone": 9},
    {"das_type": 4},
    {"tier": "key"},
    {"service": "GROUND "},
]
INVOICE_CORRUPTIONS = [
    *({name: None} for name in INVOICES.columns if name != "invoice_line_id"),
    {"billed_total": -5.0},
    {"billed_fuel": math.nan},
    {"billed_weight_lb": math.inf},
    {"billed_peak": 2},
    {"carrier": "Oxlip", "service": "GROUND"},
    {"service": "ground"},
    {"tracking_id": "unknown"},
    {"tracking_id": ""},
    {"billed_total": 0.0},
    {"zone_billed": 99},
    {"billed_weight_lb": 0.0},
    {"billed_weight_lb": 30.5},
    {"error_label": "who knows"},
    {"billed_base": 0.0, "billed_accessorials": 0.0},
    {"carrier": "Quillon", "service": "EXPRESS"},
]


def _generate_shipment(rng: random.Random, tracking_id: str | None) -> dict:
    dimensions = rng.choice(SIDES)
    random_date = date(2024, 12, 20) + timedelta(days=rng.randrange(375))
    ship_date = (
        rng.choice(PEAK_SEASON_BOUNDARIES) if rng.random() < 0.1 else random_date
    )
    return samples.make_shipment(
        tracking_id,
        dimensions,
        ship_date=ship_date.replace(month=3) if ship_date.month == 4 else ship_date,
        client=rng.choice(CLIENTS),
        origin_dc=rng.choice(["North", "South", None]),
        tier=rng.choice(["LIST", "KEY"]),
        zone=rng.choice([2, 2, 3, 3, 4, 5, 6, 7, 8]),
        service=rng.choice(["GROUND"] * 5 + list(samples.TRANSIT_DAYS_FROM_ZONE_2)),
        manifest_weight_lb=rng.choice(WEIGHTS),
        box_id=rng.choice(["S", "M1", "L", "?", None]),
        item_cube_in3=rng.choice(
            [None, 80.0, 800.0, round(math.prod(dimensions) * rng.random()) + 1]
        ),
        is_residential=rng.random() < 0.6,
        das_type=rng.choice([0, 0, 0, 1, 2, 3]),
        address_correction=rng.random() < 0.1,
        actual_days=rng.choice([None, 1, 2, 3, 6]),
    )


def _generate_manifest(rng: random.Random) -> list[dict]:
    common_fields = {
        "zone": 3,
        "box_id": "M1",
        "item_cube_in3": 267.5,
        "manifest_weight_lb": 2.25,
    }
    rows = [
        (
            _generate_shipment(rng, f"L{i:05}")
            if i % 3
            else samples.make_shipment(f"L{i:05}", (10, 10, 10), **common_fields)
        )
        for i in range(NUM_SHIPMENTS)
    ]
    rows += [
        _generate_shipment(rng, tracking_id)
        for tracking_id in ("", " L00002", "l00002", "it's \\", "line 7")
    ]
    rows += [
        _generate_shipment(rng, f"D{i}") | corruption
        for i, corruption in enumerate(MANIFEST_CORRUPTIONS)
    ]
    rows += [
        rows[100 + i] | corruption for i, corruption in enumerate(MANIFEST_CORRUPTIONS)
    ]
    rows += [
        samples.make_shipment("SWAP", client=a, origin_dc=b)
        for a, b in (("x", None), (None, "x"))
    ]
    rows += rng.sample(rows, 100) + [rows[4]] * HOT_KEY_ROWS
    rows += [
        _generate_shipment(rng, tracking_id)
        for tracking_id in ("CONFLICT", None)
        for _ in range(HOT_KEY_ROWS)
    ]
    rng.shuffle(rows)
    return rows


def _generate_billing_error(rng: random.Random, shipment: dict) -> dict:
    def make_weight_error(weight_lb: float, error_label: str) -> dict:
        overcharge = 0.5 * (weight_lb - shipment["billable_lb"])
        return {
            "billed_weight_lb": float(weight_lb),
            "billed_base": round(max(shipment["expected_base"] + overcharge, 0), 2),
            "billed_total": round(max(shipment["expected_total"] + overcharge, 0), 2),
            "error_label": error_label if overcharge > 0 else "none",
        }

    def make_dim_divisor_error(divisor: int) -> dict:
        weight_lb = math.ceil(
            max(shipment["manifest_weight_lb"], shipment["box_cube_in3"] / divisor)
        )
        return make_weight_error(weight_lb, "dim_misapplication")

    is_after_cutover = shipment["ship_date"] > date(2025, 5, 1)
    errors = [
        *[make_dim_divisor_error(104 if is_after_cutover else 122)] * 6,
        make_weight_error(
            shipment["billable_lb"] + rng.randint(1, 3), "weight_discrepancy"
        ),
        {
            "billed_base": round(
                shipment["expected_base"] + rng.choice([0.25, 0.26, 0.4, 3]), 2
            )
        },
        {
            "billed_fuel": round(shipment["expected_fuel"] * 1.2, 2),
            "error_label": "fuel_percentage_error",
        },
        {"billed_residential": 1, "billed_peak": rng.randint(0, 1)},
        {"billed_address_correction": 1, "error_label": "unearned_address_correction"},
        {"billed_peak": 1, "error_label": "unearned_peak_surcharge"},
        {"shipped_scan": False, "error_label": "manifested_not_shipped"},
    ]
    return rng.choice(errors) if rng.random() < 0.6 else {"error_label": "none"}


def _generate_invoices(rng: random.Random, shipments: list[dict]) -> list[dict]:
    hot_shipment = next(
        row for row in shipments if row["tracking_id"] == HOT_TRACKING_ID
    )
    billed_shipments = rng.sample(shipments, len(shipments) * 9 // 10) + rng.sample(
        shipments, 200
    )
    line_ids = iter(rng.sample(range(8, 10**6), 2 * HOT_KEY_ROWS))

    def generate_line(shipment: dict) -> dict:
        delay = timedelta(days=rng.choice([-1, 0, 3, 5, 9, 60, 61, 100]))
        correct_line = samples.make_invoice_line(
            shipment, next(line_ids), invoice_date=shipment["ship_date"] + delay
        )
        return correct_line | _generate_billing_error(rng, shipment)

    lines = [
        generate_line(shipment)
        for shipment in billed_shipments + [hot_shipment] * HOT_KEY_ROWS
    ]
    lines += [
        generate_line(rng.choice(shipments)) | corruption
        for corruption in INVOICE_CORRUPTIONS * 3
    ]
    lines += (
        rng.sample(lines, 100)
        + [samples.make_invoice_line(hot_shipment, 7, tracking_id=None)] * HOT_KEY_ROWS
    )
    rng.shuffle(lines)
    return lines


def _generate_amendments(rng: random.Random) -> list[dict]:
    rows = []
    for amendment_id in range(400):
        tracking_id = rng.choice(
            [f"L{rng.randrange(150):05}", f"NEW{rng.randrange(40)}", "CONFLICT"]
        )
        is_void = rng.random() < 0.2
        corruption = rng.choice(MANIFEST_CORRUPTIONS) if rng.random() < 0.2 else {}
        payload = {} if is_void else _generate_shipment(rng, tracking_id) | corruption
        amended_at = datetime(2025, 7, rng.randint(1, 3), tzinfo=UTC)
        header = {
            "amendment_id": amendment_id,
            "amended_at": amended_at,
            "is_void": is_void,
            "tracking_id": tracking_id,
        }
        rows.append(payload | header)
    return rows + rng.sample(rows, 40)


def write(folder: Path) -> str:
    """Write the synthetic input tables to ``folder``. A fixed seed makes them deterministic."""
    rng = random.Random(11)
    manifest_rows = _generate_manifest(rng)
    rated_shipments = get_expected_result(
        samples.write_input_tables(folder, manifest_rows), "rate_manifest"
    ).sort_by("tracking_id")
    return samples.write_input_tables(
        folder,
        manifest_rows,
        _generate_invoices(rng, rated_shipments.to_pylist()),
        _generate_amendments(rng),
    )
