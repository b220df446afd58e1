"""SQL expressions for parcel weights and dimensions."""

from docktally.config import SizeLimits
from docktally.functions.expressions import double_literal

DIMENSION_COLUMNS = ("length_in", "width_in", "height_in")
CUBE = "length_in * width_in * height_in"

_LONGEST = "greatest(length_in, width_in, height_in)"
_SECOND_LONGEST = "greatest(least(length_in, width_in), least(greatest(length_in, width_in), height_in))"
_SHORTEST = "least(length_in, width_in, height_in)"
_LENGTH_AND_GIRTH = f"{_LONGEST} + 2 * ({_SECOND_LONGEST} + {_SHORTEST})"

# Fraction of the box volume in use, capped at 1. Null if the item volume is unknown.
CUBE_UTILIZATION = (
    "IF(item_cube_in3 >= box_cube_in3, 1D, try_divide(item_cube_in3, box_cube_in3))"
)


def round_up_weight(weight: str) -> str:
    """Round a weight up, keeping it a double. ``ceil`` alone saturates at the maximum BIGINT."""
    return f"greatest(double(ceil({weight})), {weight})"


def unrounded_billable_weight(divisor: str) -> str:
    """Return an expression for the greater of the scale weight and the DIM weight, without rounding."""
    return f"greatest(manifest_weight_lb, box_cube_in3 / {divisor})"


def size_flags(limits: SizeLimits) -> dict[str, str]:
    """Return the size flag predicates, which are independent of the service and of dimension order."""
    return {
        "additional_handling": (
            f"{_LONGEST} > {double_literal(limits.handling_longest_in)}"
            f" OR {_SECOND_LONGEST} > {double_literal(limits.handling_second_in)}"
            f" OR manifest_weight_lb > {double_literal(limits.handling_lb)}"
        ),
        "large_package": f"{_LENGTH_AND_GIRTH} > {double_literal(limits.large_length_girth_in)}",
        "postal_size": (
            f"{_LONGEST} <= {double_literal(limits.postal_longest_in)}"
            f" AND {_LENGTH_AND_GIRTH} <= {double_literal(limits.postal_length_girth_in)}"
        ),
    }
