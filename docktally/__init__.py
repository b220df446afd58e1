"""Parcel spend audit and optimization on Spark."""

from docktally.books import Books
from docktally.config import AuditRules, FeeSchedule, RateChange, ShopPolicy, SizeLimits
from docktally.jobs.outputs import Outputs
from docktally.session import get_session
from docktally.sources.card import RateCard
from docktally.sources.readers import InputError

__all__ = [
    "AuditRules",
    "Books",
    "FeeSchedule",
    "InputError",
    "Outputs",
    "RateCard",
    "RateChange",
    "ShopPolicy",
    "SizeLimits",
    "get_session",
]
