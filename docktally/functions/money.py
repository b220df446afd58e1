"""SQL expressions for monetary arithmetic in whole cents.

Prices are computed as doubles and rounded half to even. Sums are taken over whole cents, which doubles
represent exactly up to 90 trillion dollars, so totals do not depend on row order or partitioning.
"""


def cents(amount: str) -> str:
    """Convert a dollar amount to a whole number of cents."""
    return f"rint(({amount}) * 100)"


def round_to_cents(amount: str) -> str:
    """Round a dollar amount to the nearest cent."""
    return f"({cents(amount)} / 100)"


def subtract_amounts(amount: str, deduction: str) -> str:
    """Compute the exact difference of two amounts after rounding each to the nearest cent."""
    return f"(({cents(amount)} - {cents(deduction)}) / 100)"


def total(amount: str, where: str | None = None) -> str:
    """Build an aggregate that sums amounts rounded to the cent, or returns 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({cents(amount)}){filter_clause} / 100, 0D)"


def mean(amount: str) -> str:
    """Build an aggregate that averages amounts rounded to the cent. The result is not rounded."""
    return f"try_divide(sum({cents(amount)}), 100 * count({amount}))"
