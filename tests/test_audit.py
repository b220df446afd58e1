import pytest

from docktally import Books
from docktally.operators import audit, reconcile
from tests import samples
from tests.samples import make_invoice_line, collect_by_key, make_shipment

SHIPMENTS = [
    make_shipment("plain"),
    make_shipment("fifty", zone=2, service="EXPRESS", manifest_weight_lb=30.0),
    make_shipment("cheap", zone=2, service="POST", manifest_weight_lb=5.0),
    make_shipment("late", service="EXPRESS", actual_days=5),
    make_shipment("late ground", actual_days=9),
]


@pytest.fixture(scope="module")
def rated(spark, card):
    return collect_by_key(samples.make_rated_shipments(spark, card, SHIPMENTS))


@pytest.fixture
def screen(spark, card):
    def screen_lines(*lines: dict):
        invoices = samples.invoices(spark, lines)
        shipments = samples.make_rated_shipments(spark, card, SHIPMENTS)
        screened_df = audit.screen_invoice_lines(
            reconcile.reconcile(invoices, shipments, card), card
        )
        return [
            row
            for _, row in sorted(collect_by_key(screened_df, "invoice_line_id").items())
        ]

    return screen_lines


def test_correct_invoices_have_no_audit_exceptions(spark, awkward_dir):
    books = Books(spark, awkward_dir)
    lines = [
        make_invoice_line(shipment, line_id)
        for line_id, shipment in enumerate(books.shipments.collect())
    ]
    books.invoices = samples.invoices(spark, lines)
    audited_df, divisors_df = books.audit()

    assert audited_df.filter(
        "matched AND variance_usd = 0 AND exception_type = 'none'"
    ).count() == len(lines)
    assert divisors_df.isEmpty()


def test_each_rule_computes_its_recovery_amount(screen, rated):
    cases = [
        (
            "plain",
            {"billed_weight_lb": 12.0, "billed_base": 23.0},
            "weight_discrepancy",
            2.2,
        ),
        ("fifty", {"billed_residential": 1}, "unearned_residential", 6.24),
        ("cheap", {"billed_residential": 1}, "unearned_residential", 5.95),
        ("late", {"billed_fuel": 10.0}, "fuel_percentage_error", 1.6),
        ("late ground", {"billed_peak": 1}, "unearned_peak_surcharge", 3.1),
    ]
    results = screen(
        *(
            make_invoice_line(rated[tracking_id], n, **error)
            for n, (tracking_id, error, *_) in enumerate(cases)
        )
    )
    assert [(row.exception_type, row.recovery_usd) for row in results] == [
        c[2:] for c in cases
    ]


def test_recovery_uses_first_matching_rule_and_is_clamped_to_billed_total(
    screen, rated
):
    multi_error, capped, floored = screen(
        make_invoice_line(
            rated["plain"], 1, billed_base=22.0, billed_peak=1, billed_residential=1
        ),
        make_invoice_line(rated["cheap"], 2, billed_address_correction=1),
        make_invoice_line(rated["fifty"], 3, billed_weight_lb=31.0, billed_base=49.5),
    )
    assert (multi_error.exception_type, multi_error.recovery_usd) == (
        "rate_variance",
        1.1,
    )
    assert (
        multi_error.flag_unearned_residential
        and multi_error.flag_unearned_peak_surcharge
    )
    assert capped.recovery_usd == capped.billed_total == 8
    assert (floored.exception_type, floored.recovery_usd) == ("weight_discrepancy", 0)


@pytest.mark.parametrize(("extra_cent", "flagged"), [(0, False), (0.01, True)])
def test_rate_variance_is_flagged_only_above_tolerance(
    screen, rated, extra_cent, flagged
):
    results = screen(
        make_invoice_line(rated["fifty"], 1, billed_base=51.0 + extra_cent),
        make_invoice_line(rated["cheap"], 2, billed_base=8.25 + extra_cent),
        make_invoice_line(rated["plain"], 3, billed_base=21.42 + extra_cent),
    )
    assert [row.flag_rate_variance for row in results] == [flagged] * 3


def test_duplicates_match_on_exact_tracking_id_ordered_by_line_id(screen, rated):
    shipment = rated["plain"]
    results = screen(
        make_invoice_line(shipment, 9, shipped_scan=False),
        *[make_invoice_line(shipment, 2)] * 2,
        make_invoice_line(shipment, 1, billed_total=-1.0),
        make_invoice_line(shipment, 3, tracking_id="PLAIN"),
        *(make_invoice_line(shipment, n, tracking_id=None) for n in (4, 5)),
        *(make_invoice_line(shipment, n, tracking_id="line 4") for n in (6, 7)),
    )
    assert [
        (row.invoice_line_id, row.matched, row.exception_type) for row in results
    ] == [
        (2, True, "none"),
        *((n, False, "none") for n in (3, 4, 5, 6)),
        (7, False, "duplicate_billing"),
        (9, True, "duplicate_billing"),
    ]
    assert all(row.recovery_usd == row.billed_total for row in results[-2:])


def test_unmatched_line_triggers_only_full_refund_rules(screen, rated):
    errors = {
        "billed_weight_lb": 70.0,
        "billed_fuel": 50.0,
        "billed_peak": 1,
        "shipped_scan": False,
    }
    (row,) = screen(
        make_invoice_line(rated["plain"], 1, tracking_id="stranger", **errors)
    )
    assert [row[flag] for flag in audit.FLAGS] == [False, True, *[False] * 7]
    assert (row.variance_usd, row.gsr_eligible) == (None, False)


def test_late_guaranteed_shipment_is_refunded_once_in_addition_to_recovery(
    screen, rated
):
    original, duplicate, ground = screen(
        make_invoice_line(rated["late"], 1, billed_peak=1),
        make_invoice_line(rated["late"], 2),
        make_invoice_line(rated["late ground"], 3),
    )
    assert (original.gsr_refund_usd, original.recovery_usd) == (
        original.billed_total,
        3.1,
    )
    assert (duplicate.gsr_refund_usd, ground.gsr_refund_usd) == (0, 0)
