from dataclasses import replace

import pytest

from docktally import Books, ShopPolicy
from docktally.operators import shopping
from tests import samples
from tests.samples import collect_by_key, make_shipment

SMALL_DIMENSIONS = (4, 4, 4)


def test_least_cost_plan_handles_ties_min_saving_and_ineligible_parcels(spark, card):
    rows = [
        make_shipment("tied", SMALL_DIMENSIONS, zone=6, manifest_weight_lb=5.0),
        make_shipment("just enough", SMALL_DIMENSIONS, zone=6, manifest_weight_lb=8.0),
        make_shipment("too little", SMALL_DIMENSIONS, zone=6, manifest_weight_lb=9.0),
        make_shipment("too heavy", manifest_weight_lb=90.0),
    ]
    plan = collect_by_key(
        shopping.build_least_cost_plan(
            samples.make_rated_shipments(spark, card, rows), card, min_saving=0.44
        )
    )
    assert {
        tracking_id: (row.optimal_service, row.savings, row.switched)
        for tracking_id, row in plan.items()
    } == {
        "tied": ("ROAD", 1.1, True),
        "just enough": ("ROAD", 0.44, True),
        "too little": ("GROUND", 0, False),
        "too heavy": ("GROUND", 0, False),
    }


@pytest.mark.parametrize(
    "bad", [{"caps": {"Vantrel": 18}}, {"slack_days": -1}, {"min_saving": -1}]
)
def test_rejects_invalid_policy(bad):
    with pytest.raises(ValueError):
        ShopPolicy(**bad)


def test_rate_shopping_supports_sixty_services(spark, card, awkward_dir):
    ground = card.services[0]
    competitors = [
        ground._replace(service=f"R{n}", rate_a=9.9 - n / 10, dim_divisor=141 + n)
        for n in range(53)
    ]
    transit_days = {
        (competitor.service, zone): 1
        for competitor in competitors
        for zone in competitor.zones
    }
    large_card = replace(
        card,
        services=(*card.services, *competitors),
        transit_days=card.transit_days | transit_days,
    )
    plan_df = shopping.build_least_cost_plan(
        Books(spark, awkward_dir, large_card).shipments, large_card
    )

    selected_services = {row.optimal_service for row in plan_df.collect()}
    assert selected_services & {competitor.service for competitor in competitors} == {
        "R52"
    }
