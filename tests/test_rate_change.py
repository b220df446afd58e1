from dataclasses import replace

import pytest

from docktally import InputError, Outputs
from docktally.operators import rating
from docktally.queries.rate_changes import proposed_tariff_impact
from docktally.sources import prices
from docktally.sources.readers import read_table
from docktally.sources.schemas import SERVICES
from tests import samples
from tests.samples import collect_by_key, make_shipment


@pytest.mark.parametrize("most_bytes", [prices.MAX_BROADCAST_BYTES, 0])
def test_joins_full_price_list_for_sixty_services(spark, card, monkeypatch, most_bytes):
    monkeypatch.setattr(prices, "MAX_BROADCAST_BYTES", most_bytes)
    services = tuple(card.services[0]._replace(service=f"S{n}") for n in range(60))
    transit_days = {
        (service.service, zone): 3 for service in services for zone in service.zones
    }
    large_card = replace(card, services=services, transit_days=transit_days)
    prices_df = spark.range(60 * 7 * 70).selectExpr(
        "concat('S', id div 490) AS service",
        "id div 70 % 7 + 2 AS zone",
        "id % 70 + 1 AS weight_lb",
        "id AS published_base",
    )
    rows = [
        samples.make_shipment(
            str(n), service=f"S{n}", zone=2 + n % 7, manifest_weight_lb=10.0 + n
        )
        for n in range(60)
    ]
    parcels_df = rating.resolve_service(samples.manifest(spark, rows), large_card)
    quotes_df = rating.quote_parcels(
        parcels_df, large_card, prices.PriceList(prices_df.union(prices_df))
    ).select("tracking_id", "base")
    assert dict(quotes_df.collect()) == {
        str(n): 490 * n + 70 * (n % 7) + 9 + n for n in range(60)
    }


def test_rejects_conflicting_prices_for_same_key(spark):
    prices_df = spark.range(2).selectExpr(
        "'GROUND' AS service", "2 AS zone", "1 AS weight_lb", "id AS published_base"
    )
    with pytest.raises(InputError, match="two prices"):
        prices.PriceList(prices_df)


def test_current_prices_have_no_impact_and_unpriced_shipments_are_counted_separately(
    spark, awkward_dir
):
    outputs = Outputs(spark)
    detail_df = proposed_tariff_impact(
        spark, awkward_dir, outputs.folder, divisors={"POST": 20}
    )
    report = samples.collect_by_key(
        outputs.report("proposed_tariff_by_service").read(), "service"
    )

    assert detail_df.filter("service <> 'POST' AND NOT increase <=> 0").isEmpty()
    assert (
        report["POST"].proposed_unpriced
        == detail_df.filter("increase IS NULL").count()
        > 0
    )
    assert {
        (row.list_only_impact, row.list_only_unpriced) for row in report.values()
    } == {(0, 0)}
