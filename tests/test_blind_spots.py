import pytest

from docktally.operators import audit, blind_spots, reconcile
from tests import samples
from tests.samples import make_invoice_line, collect_by_key, make_shipment


def reconciled(spark, card, rows, overrides):
    """Return rated shipments and one reconciled invoice line per shipment, correct except for its overrides."""
    shipments = samples.make_rated_shipments(spark, card, rows)
    rated_by_id = collect_by_key(shipments)
    lines = [
        make_invoice_line(rated_by_id[row["tracking_id"]], n, **override)
        for n, (row, override) in enumerate(zip(rows, overrides))
    ]
    return shipments, reconcile.reconcile(
        samples.invoices(spark, lines), shipments, card
    )


def test_zone_overcharge_is_capped_at_price_difference_between_zones(spark, card):
    overrides = [
        {"zone_billed": 7, "billed_base": 25.0},
        {"zone_billed": 6, "billed_base": 40.0},
        {"zone_billed": 6},
        {"zone_billed": 4},
        {"zone_billed": None},
        {"zone_billed": 7, "shipped_scan": False},
        {"zone_billed": 6, "billed_base": 21.3},
    ]
    _, lines = reconciled(
        spark, card, [make_shipment(str(n)) for n in range(len(overrides))], overrides
    )
    overcharges = collect_by_key(
        blind_spots.find_zone_overcharges(audit.screen_invoice_lines(lines, card), card)
    )
    amounts = {
        tracking_id: (row.overcharge_usd, row.unclaimed_usd)
        for tracking_id, row in overcharges.items()
    }
    assert amounts == {"0": (4.4, 0), "1": (2.2, 0), "2": (0, 0), "6": (0.33, 0.33)}
    assert (overcharges["0"].exception_type, overcharges["0"].claimed_usd) == (
        "rate_variance",
        4.4,
    )
    assert (overcharges["6"].exception_type, overcharges["6"].claimed_usd) == (
        "none",
        0,
    )


def test_misread_tracking_id_requires_exactly_one_candidate(spark, card):
    billed_ids = {
        "AB1": " ab1 ",
        "CD2": "Cd2",
        "cd2": "cd2",
        "EF3": "EF33",
        "GH4": None,
    }
    overrides = [{"tracking_id": tracking_id} for tracking_id in billed_ids.values()]
    shipments, lines = reconciled(
        spark,
        card,
        [make_shipment(tracking_id) for tracking_id in billed_ids],
        overrides,
    )
    (row,) = blind_spots.find_misread_labels(lines, shipments).collect()
    assert (row.tracking_id, row.likely_tracking_id, row.variance_usd) == (
        " ab1 ",
        "AB1",
        0,
    )


def test_scale_drift_flags_only_sites_with_significantly_higher_discrepancy_rate(
    spark, card
):
    sites = ["North"] * 100 + [None] * 100
    rows = [make_shipment(str(n), origin_dc=site) for n, site in enumerate(sites)]
    overrides = [
        {"billed_weight_lb": 12.0} if 70 <= n < 110 else {} for n in range(len(rows))
    ]
    _, lines = reconciled(spark, card, rows, overrides)
    drift_by_site = collect_by_key(
        blind_spots.detect_scale_drift(audit.screen_invoice_lines(lines, card)),
        "origin_dc",
    )

    assert drift_by_site["North"].z_score == pytest.approx(
        (0.3 - 0.1) / (0.2 * 0.8 * 0.02) ** 0.5
    )
    assert (drift_by_site["North"].check_scales, drift_by_site[None].check_scales) == (
        True,
        False,
    )


def test_second_incorrect_divisor_is_not_counted_as_scale_drift(spark, card):
    rows = [
        make_shipment(
            str(n), sides=(20, 20, 15), origin_dc="North" if n < 60 else "South"
        )
        for n in range(90)
    ]
    overrides = [
        {"billed_weight_lb": 55.0 if n < 60 else 48.0} for n in range(len(rows))
    ]
    screened_df = audit.screen_invoice_lines(
        reconciled(spark, card, rows, overrides)[1], card
    )

    assert (
        audit.audit(screened_df).lines.filter("flag_weight_discrepancy").count() == 30
    )
    assert [
        site.discrepancies
        for site in blind_spots.detect_scale_drift(screened_df).collect()
    ] == [0, 0]
