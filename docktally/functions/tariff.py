"""Tariff expressions for coverage, billable weight, published price, fees and fuel.

The expressions read the columns added by ``rating.with_rating_inputs``. The order of operations is part
of the tariff: it affects the last floating-point bit, and therefore how half-cent ties are rounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from docktally.config import MIN_ZONE, FeeSchedule, SizeLimits
from docktally.functions.expressions import (
    constant,
    double_literal,
    case_when,
    element_at_index,
)
from docktally.functions.parcel import unrounded_billable_weight

# The tariff's fixed, per-zone, per-pound and per-pound-per-zone coefficients.
_RATE_TERMS = ("rate_a", "rate_b", "rate_c", "rate_d")
# Price floor as a fraction of the fixed term. It only matters when a coefficient is negative.
MINIMUM_CHARGE_SHARE = 0.92

# Offset of the row's zone from the nearest zone.
DISTANCE = f"double(zone) - {MIN_ZONE}"

FUEL_SURCHARGED_FEES = (
    "acc_residential",
    "acc_das",
    "acc_additional_handling",
    "acc_large_package",
)
FEES = (*FUEL_SURCHARGED_FEES, "acc_address_correction", "acc_peak")
# The charges that depend on the billable weight.
WEIGHT_BASED_CHARGES = ("base", "acc_peak")


def in_peak_season(fees: FeeSchedule) -> str:
    """Build a predicate that checks whether ``ship_date`` falls in the peak season of any year."""
    start_mmdd, end_mmdd = (
        100 * month + day for month, day in (fees.peak_start, fees.peak_end)
    )
    # A modular offset from the start date also handles seasons that cross the year boundary.
    offset = f"pmod(100 * month(ship_date) + day(ship_date) - {start_mmdd}, 1200)"
    return f"({offset} <= {(end_mmdd - start_mmdd) % 1200})"


def weight_band(fees: FeeSchedule, pounds: str = "billable_lb") -> str:
    """Return an expression for the weight band: 0 for light, 1 for mid and 2 for heavy."""
    bands = [(f"{pounds} <= {fees.light_lb}", "0"), (f"{pounds} <= {fees.mid_lb}", "1")]
    return case_when(bands, "2")


def charge_totals(charges: Mapping[str, str]) -> dict[str, str]:
    """Build the accessorials, fuel and total expressions from the base, the six fees and the fuel index."""
    accessorials = "(" + " + ".join(charges[fee] for fee in FEES) + ")"
    fuel_basis = " + ".join(charges[name] for name in ("base", *FUEL_SURCHARGED_FEES))
    fuel = f"({fuel_basis}) * {charges['fuel_pct']}"
    total = f"{charges['base']} + {accessorials} + {fuel}"
    return {"accessorials": accessorials, "fuel": fuel, "total": total}


@dataclass(frozen=True)
class Tariff:
    """Builds pricing expressions for the entry in ``services`` indexed by each row's ``service_no``.

    Each service is a mapping of contract terms. The terms are inlined into the query plan as literals, so
    pricing needs no join, and a term shared by all services needs no lookup either. ``listed_price`` names
    a column whose non-null values override the tariff price.
    """

    services: Sequence[Mapping[str, object]]
    fees: FeeSchedule
    limits: SizeLimits
    listed_price: str | None = None

    def __getitem__(self, term: str) -> str:
        values = [service[term] for service in self.services]
        distinct = list(dict.fromkeys(values))
        if len(distinct) == 1:
            return constant(values[0])
        if isinstance(values[0], tuple) and 2 * len(distinct) < len(values):
            return element_at_index(
                distinct,
                element_at_index(
                    [distinct.index(value) for value in values], "service_no"
                ),
            )
        return element_at_index(values, "service_no")

    def _look_up(self, term: str, index: str, sql_type: str, table_name: str) -> str:
        """Look up a value in a rate card table. If the table is missing, only queries that use it fail."""
        if self.services[0][term] is None:
            return f"{sql_type}(raise_error('input table {table_name} is missing'))"
        return f"get({self[term]}, {index})"

    def transit_days(self) -> str:
        """Look up the promised transit days for the row's zone. Null if the service does not cover it."""
        return self._look_up("transit_days", "zone", "int", "transit_times")

    def discount_pct(self) -> str:
        """Look up the negotiated discount for the row's tier."""
        return self._look_up("discounts", "tier_no", "double", "discount_tiers")

    def fuel_pct(self) -> str:
        """Look up the fuel index for the row's month."""
        return self._look_up("fuel_index", "month - 1", "double", "fuel_rates")

    def coverage(self) -> dict[str, str]:
        """Return the zone, weight and size predicates that a parcel must satisfy to use the service."""
        return {
            "zone_ok": f"(zone >= {self['min_zone']} AND zone <= {self['max_zone']})",
            "weight_ok": f"{unrounded_billable_weight(self['dim_divisor'])} <= {self['max_weight']}",
            "size_ok": f"({self['mode']} <> 'Postal' OR postal_size)",
        }

    def covered(self) -> str:
        """Build a predicate that checks whether the service can carry the parcel."""
        return "(" + " AND ".join(self.coverage().values()) + ")"

    def billable_lb(self) -> str:
        """Return the greater of scale and DIM weight, rounded up and capped at ``max_billable_lb``."""
        weight = unrounded_billable_weight(self["dim_divisor"])
        return f"int(least(ceil({weight}), {self.limits.max_billable_lb}))"

    def published_price(self, pounds: str) -> str:
        """Return an expression for the list price of a whole-pound weight in the row's zone."""
        a, b, c, d = (self[term] for term in _RATE_TERMS)
        price = f"({a} + {b} * distance + {pounds} * ({c} + {d} * distance))"
        if any(service[term] < 0 for service in self.services for term in _RATE_TERMS):
            price = f"greatest({a} * {double_literal(MINIMUM_CHARGE_SHARE)}, {price})"
        if any(service["listed_prices"] for service in self.services):
            price_lookup = (
                f"get(get({self['listed_prices']}, zone - {MIN_ZONE}), {pounds} - 1)"
            )
            price = f"coalesce({price_lookup}, {price})"
        if self.listed_price:
            price = f"coalesce({self.listed_price}, {price})"
        if any(service["price_factor"] != 1 for service in self.services):
            price = f"({price} * {self['price_factor']})"
        return price

    def charges(self, pounds: str = "billable_lb") -> dict[str, str]:
        """Return expressions for the discounted base, six fees and fuel index. Fees are never discounted."""
        peak_fee = f"get({self['peak_fees']}, {weight_band(self.fees, pounds)})"
        handling_applies = "additional_handling AND NOT large_package"
        return {
            "base": f"{self.published_price(pounds)} * (1 - {self.discount_pct()})",
            "acc_residential": f"IF(is_residential, {self['residential_fee']}, 0D)",
            "acc_das": f"get({self['das_fees']}, das_type)",
            "acc_additional_handling": f"IF({handling_applies}, {self['handling_fee']}, 0D)",
            "acc_large_package": f"IF(large_package, {self['large_package_fee']}, 0D)",
            "acc_address_correction": f"IF(address_correction, {self['address_fee']}, 0D)",
            "acc_peak": f"IF(is_residential AND in_peak, {peak_fee}, 0D)",
            "fuel_pct": self.fuel_pct(),
        }

    def total(self, pounds: str = "billable_lb") -> str:
        """Return the unrounded total charge as a single expression."""
        return charge_totals(self.charges(pounds))["total"]
