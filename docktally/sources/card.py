"""The contract rate card, the box sizes and the what-if scenarios.

These reference tables describe the contract and do not grow with shipment volume. They are loaded into
immutable objects, subject to a row limit, so a what-if rate card is just a modified copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from docktally.config import (
    FEE_UPLIFTS,
    MAX_ZONE,
    MONTHS,
    ZONES,
    FeeSchedule,
    RateChange,
    SizeLimits,
)
from docktally.functions.expressions import constant, with_columns, index_of
from docktally.functions.tariff import Tariff
from docktally.plans.concurrency import run_concurrently
from docktally.sources import schemas
from docktally.sources.prices import PriceList
from docktally.sources.readers import InputError, MissingTableError, read_settings

_LOOKUP_SCHEMAS = {
    "transit_days": schemas.TRANSIT,
    "discounts": schemas.DISCOUNTS,
    "fuel_index": schemas.FUEL,
}


class Service(NamedTuple):
    """A carrier service with its coverage limits and the four coefficients of its published tariff."""

    service: str
    service_ord: int
    carrier: str
    mode: str
    min_zone: int
    max_zone: int
    max_weight: int
    dim_divisor: int
    rate_a: float
    rate_b: float
    rate_c: float
    rate_d: float
    price_factor: float = 1.0

    @property
    def zones(self) -> range:
        """The zones that the service delivers to."""
        return range(self.min_zone, self.max_zone + 1)


@dataclass(frozen=True)
class RateCard:
    """The reference data needed to price a parcel.

    ``services`` are in catalog order, which is the tie-breaker; the first is the default service.
    ``prices`` overrides the tariff formula for specific (service, zone, weight_lb) cells. A lookup
    is None if its table is missing, in which case only operations that need it fail.
    """

    services: tuple[Service, ...]
    transit_days: Mapping[tuple[str, int], int] | None
    discounts: Mapping[tuple[str, str], float] | None
    fuel_index: Mapping[tuple[str, int], float] | None
    fees: FeeSchedule = FeeSchedule()
    limits: SizeLimits = SizeLimits()
    prices: Mapping[tuple[str, int, int], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.services or self.discounts == {}:
            raise InputError(
                "the rate card needs at least one service and one discount tier"
            )
        for svc in self.services:
            required = (
                (self.transit_days, {(svc.service, zone) for zone in svc.zones}),
                (
                    self.discounts,
                    {(tier, svc.mode) for tier, _ in self.discounts or ()},
                ),
                (self.fuel_index, {(svc.mode, month) for month in MONTHS}),
            )
            if missing := [
                key
                for lookup, keys in required
                if lookup is not None
                for key in keys - lookup.keys()
            ]:
                raise InputError(
                    f"the rate card has no transit time, discount or fuel for {missing}"
                )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RateCard:
        """Load the services and any lookup tables in ``data_dir``, using the default fees and limits."""

        def load_lookup(schema: schemas.Schema) -> dict | None:
            try:
                return {
                    row[:2]: row[2] for row in read_settings(spark, data_dir, schema)
                }
            except MissingTableError:
                return None

        loaders = (partial(load_lookup, schema) for schema in _LOOKUP_SCHEMAS.values())
        service_rows, *lookups = run_concurrently(
            spark, lambda: read_settings(spark, data_dir, schemas.SERVICES), *loaders
        )
        catalog = sorted(
            (Service(*row) for row in service_rows), key=lambda svc: svc.service_ord
        )
        return cls(tuple(catalog), *lookups)

    def require(self, *lookups: str) -> None:
        """Raise ``MissingTableError`` if a named lookup table is missing. Checks all lookups by default."""
        for name in lookups or _LOOKUP_SCHEMAS:
            if getattr(self, name) is None:
                raise MissingTableError(
                    f"input table {_LOOKUP_SCHEMAS[name].table} is missing"
                )

    @cached_property
    def tiers(self) -> list[str]:
        """The sorted discount tiers, indexed by the ``tier_no`` column."""
        self.require("discounts")
        return sorted({tier for tier, _ in self.discounts})

    @cached_property
    def service_names(self) -> list[str]:
        """The service names, indexed by the ``service_no`` column."""
        return [svc.service for svc in self.services]

    def tariff(self, *services: Service) -> Tariff:
        """Build the pricing expressions for each row's own service, or for the given services only."""
        return Tariff(
            [self._terms(s) for s in services or self.services], self.fees, self.limits
        )

    def with_prices(self, prices: DataFrame) -> RateCard:
        """Return a copy whose tariff is overridden by a price list (service, zone, weight_lb, published_base).

        Intended for rate shopping and right-sizing, which evaluate many cells per parcel. Only cells that the
        card covers are collected, which bounds driver memory. To price one cell per parcel, join a ``PriceList``.
        """
        tariff = self.tariff()
        cells = with_columns(
            PriceList(prices).cells,
            service_no=index_of(constant(self.service_names), "service"),
        )
        in_zone = tariff.coverage()["zone_ok"]
        max_weight = tariff["max_weight"]
        is_covered = (
            f"service_no >= 0 AND {in_zone} AND weight_lb BETWEEN 1 AND {max_weight}"
        )
        return replace(
            self,
            prices={
                row[:3]: row.published_base
                for row in cells.filter(is_covered).collect()
            },
        )

    def with_divisors(self, divisors: Mapping[str, int]) -> RateCard:
        """Return a copy with the DIM divisors of the given services overridden."""
        if invalid := {
            name: d
            for name, d in divisors.items()
            if name not in self.service_names or d <= 0
        }:
            raise InputError(
                f"a divisor must be above 0 and for a service of the card: {invalid}"
            )
        services = (
            svc._replace(dim_divisor=divisors.get(svc.service, svc.dim_divisor))
            for svc in self.services
        )
        return replace(self, services=tuple(services))

    def changed(self, change: RateChange) -> RateCard:
        """Return a copy with the rate change applied. Zones, weight limits and discounts are unchanged."""
        uplift_by_mode = {
            "Ground": change.ground_uplift,
            "Air": change.air_uplift,
            "Postal": change.postal_uplift,
        }
        services = tuple(
            svc._replace(price_factor=svc.price_factor * (1 + uplift_by_mode[svc.mode]))
            for svc in self.services
        )
        fuel_index = self.fuel_index and {
            (mode, month): pct if mode == "Postal" else pct + change.fuel_shift
            for (mode, month), pct in self.fuel_index.items()
        }
        card = replace(
            self,
            services=services,
            fuel_index=fuel_index,
            fees=_apply_fee_uplifts(self.fees, change),
        )
        national_ground = [
            s.service for s in services if s.mode == "Ground" and s.max_zone == MAX_ZONE
        ]
        ground_divisors = (
            {}
            if change.ground_divisor is None
            else dict.fromkeys(national_ground, change.ground_divisor)
        )
        return card.with_divisors({**ground_divisors, **change.divisors})

    def _terms(self, svc: Service) -> dict[str, object]:
        fees = self.fees
        fee_multiplier = 0.0 if svc.mode == "Postal" else 1.0
        residential = (
            fees.residential_air if svc.mode == "Air" else fees.residential_ground
        )
        transit_keys = [
            (svc.service, zone) if zone in svc.zones else None
            for zone in range(MAX_ZONE + 1)
        ]
        return {
            **svc._asdict(),
            "transit_days": self.transit_days
            and tuple(self.transit_days.get(key) for key in transit_keys),
            "discounts": self.discounts
            and tuple(self.discounts[tier, svc.mode] for tier in self.tiers),
            "fuel_index": self.fuel_index
            and tuple(self.fuel_index[svc.mode, m] for m in MONTHS),
            "listed_prices": self._listed_prices(svc),
            "residential_fee": fee_multiplier * residential,
            "das_fees": tuple(fee_multiplier * fee for fee in fees.das_by_type),
            "handling_fee": fee_multiplier * fees.additional_handling,
            "large_package_fee": fee_multiplier * fees.large_package,
            "address_fee": fee_multiplier * fees.address_correction,
            "peak_fees": tuple(fee_multiplier * fee for fee in fees.peak_by_band),
        }

    def _listed_prices(self, svc: Service) -> tuple | None:
        if not any(service == svc.service for service, _, _ in self.prices):
            return None
        weights = range(1, svc.max_weight + 1)
        return tuple(
            tuple(self.prices.get((svc.service, z, lb)) for lb in weights)
            for z in ZONES
        )


def _apply_fee_uplifts(fees: FeeSchedule, change: RateChange) -> FeeSchedule:
    uplifts = {
        name.removesuffix("_uplift"): getattr(change, name) for name in FEE_UPLIFTS
    }
    uplifts["residential_ground"] = uplifts["residential_air"] = uplifts.pop(
        "residential"
    )
    return replace(
        fees,
        **{fee: getattr(fees, fee) * (1 + uplift) for fee, uplift in uplifts.items()},
    )


def build_combined_tariff(cards: Sequence[RateCard]) -> Tariff:
    """Combine variants of a rate card into one tariff, numbering services consecutively across cards."""
    services = [terms for card in cards for terms in card.tariff().services]
    return Tariff(services, cards[0].fees, cards[0].limits)


class Box(NamedTuple):
    """A carton size."""

    box_id: str
    length_in: float
    width_in: float
    height_in: float

    @property
    def volume(self) -> float:
        """The volume in cubic inches."""
        return self.length_in * self.width_in * self.height_in


def read_boxes(
    spark: SparkSession, data_dir: str, schema: schemas.Schema = schemas.BOXES
) -> list[Box]:
    """Load the box catalog, or another table of box sizes."""
    return [Box(*row) for row in read_settings(spark, data_dir, schema)]


def read_scenarios(spark: SparkSession, data_dir: str) -> dict[str, RateChange]:
    """Load the what-if rate changes by scenario name. Each applies one uplift to all fees except the peak fee."""
    return {
        row.scenario: RateChange(
            ground_uplift=row.ground_uplift,
            air_uplift=row.air_uplift,
            postal_uplift=row.postal_uplift,
            fuel_shift=row.fuel_shift,
            ground_divisor=row.ground_divisor,
            **dict.fromkeys(FEE_UPLIFTS, row.fee_uplift),
        )
        for row in read_settings(spark, data_dir, schemas.SCENARIOS)
    }
