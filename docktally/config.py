"""Contract terms and business policies that are configured as parameters rather than read from tables.

Amounts are in US dollars, weights in pounds and dimensions in inches. Uplifts and shares are fractions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MIN_ZONE = 2
MAX_ZONE = 8
ZONES = range(MIN_ZONE, MAX_ZONE + 1)
MONTHS = range(1, 13)


@dataclass(frozen=True)
class FeeSchedule:
    """Accessorial fees in the carrier contract. None of them apply to Postal services."""

    residential_ground: float = 5.95
    residential_air: float = 5.20
    das_standard: float = 4.85
    das_extended: float = 9.10
    das_commercial: float = 3.95
    additional_handling: float = 17.50
    large_package: float = 145.00
    address_correction: float = 21.00
    peak_light: float = 1.65
    peak_mid: float = 3.10
    peak_heavy: float = 6.00
    # Maximum billable weight (inclusive) of the light and mid bands.
    light_lb: int = 5
    mid_lb: int = 20
    # First and last day of the peak season as (month, day). The range may cross the year boundary.
    peak_start: tuple[int, int] = (10, 15)
    peak_end: tuple[int, int] = (1, 15)

    @property
    def das_by_type(self) -> tuple[float, ...]:
        """Delivery area surcharges indexed by ``das_type``: 0 (none), 1, 2 and 3."""
        return (0.0, self.das_standard, self.das_extended, self.das_commercial)

    @property
    def peak_by_band(self) -> tuple[float, ...]:
        """Peak fees indexed by weight band: light, mid and heavy."""
        return (self.peak_light, self.peak_mid, self.peak_heavy)


@dataclass(frozen=True)
class SizeLimits:
    """Size and weight limits in the carrier contract. All limits are inclusive."""

    max_billable_lb: int = 70
    handling_longest_in: float = 48
    handling_second_in: float = 30
    handling_lb: float = 50
    large_length_girth_in: float = 105
    postal_longest_in: float = 22
    postal_length_girth_in: float = 84


@dataclass(frozen=True)
class AuditRules:
    """Tolerances for the billing rules and thresholds for detecting a systemic DIM divisor error."""

    rate_tolerance_usd: float = 0.25
    rate_tolerance_share: float = 0.02
    fuel_tolerance: float = 0.004
    min_divisor: int = 100
    max_divisor: int = 138
    min_candidates: int = 5
    quiet_percentile: int = 40
    min_peak_hits: int = 10
    min_peak_over_baseline: float = 5
    min_peak_share: float = 0.03
    plateau_share: float = 0.75


@dataclass(frozen=True)
class RateChange:
    """A what-if change to the rate card. The defaults are a no-op.

    ``ground_divisor`` overrides the DIM divisor of Ground services that reach the farthest zone.
    ``divisors`` overrides it by service name and takes precedence. ``fuel_shift`` is added to the fuel
    index of every mode except Postal. The peak fee is never changed.
    """

    ground_uplift: float = 0.0
    air_uplift: float = 0.0
    postal_uplift: float = 0.0
    residential_uplift: float = 0.0
    das_standard_uplift: float = 0.0
    das_extended_uplift: float = 0.0
    das_commercial_uplift: float = 0.0
    additional_handling_uplift: float = 0.0
    large_package_uplift: float = 0.0
    address_correction_uplift: float = 0.0
    fuel_shift: float = 0.0
    ground_divisor: int | None = None
    divisors: Mapping[str, int] = field(default_factory=dict)


BASE_UPLIFTS = ("ground_uplift", "air_uplift", "postal_uplift")
FEE_UPLIFTS = (
    "residential_uplift",
    "das_standard_uplift",
    "das_extended_uplift",
    "das_commercial_uplift",
    "additional_handling_uplift",
    "large_package_uplift",
    "address_correction_uplift",
)

# The general rate increase that the carriers announced for next year.
NEXT_YEAR_RATE_CHANGE = RateChange(
    ground_uplift=0.059,
    air_uplift=0.062,
    postal_uplift=0.048,
    residential_uplift=0.072,
    das_standard_uplift=0.095,
    das_extended_uplift=0.110,
    das_commercial_uplift=0.085,
    additional_handling_uplift=0.088,
    large_package_uplift=0.065,
    address_correction_uplift=0.060,
    fuel_shift=0.008,
    ground_divisor=130,
)


@dataclass(frozen=True)
class ShopPolicy:
    """Constraints on reassigning a shipment to another service during rate shopping.

    ``caps`` maps each carrier to its maximum share of all shipments; caps are applied in the given order.
    ``slack_days`` relaxes the promised delivery time. Reassignments that save less than ``min_saving``
    are skipped.
    """

    caps: Mapping[str, float] = field(default_factory=dict)
    slack_days: int = 0
    min_saving: float = 0.50

    def __post_init__(self) -> None:
        if not all(0 <= share <= 1 for share in self.caps.values()):
            raise ValueError(
                f"capacity shares must lie between 0 and 1: {dict(self.caps)}"
            )
        if self.slack_days < 0 or self.min_saving < 0:
            raise ValueError("slack_days and min_saving cannot be negative")


REGIONAL_CARRIER = "Vantrel"

# The policy that is feasible today: the regional carrier can handle at most 18% of the volume.
EXECUTABLE_POLICY = ShopPolicy(caps={REGIONAL_CARRIER: 0.18})

# Minimum ratio of box volume to item volume, to leave room for padding.
VOID_ALLOWANCE = 1.25
