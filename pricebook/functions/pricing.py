"""Validity predicates and price calculations for stored prices."""

from datetime import datetime

from pricebook.functions.sql import equals, literal
from pricebook.rules import ACTIVE_QUOTE

IS_ACTIVE_QUOTE = equals("quote_status", ACTIVE_QUOTE)


def is_effective_at(moment: datetime) -> str:
    """Build a predicate for rows whose validity period includes ``moment``. Null bounds never match."""
    return f"(effective_date <= {literal(moment)} AND expiration_date >= {literal(moment)})"


def is_expired(moment: datetime) -> str:
    """Build a predicate for rows that expired before ``moment``. It is never null, so it is safe to negate."""
    return f"(expiration_date IS NOT NULL AND expiration_date < {literal(moment)})"


def apply_discount(price: str, percent: str) -> str:
    """Apply a percentage discount exactly, then round half up to four decimal places. A null discount counts as zero.

    Multiplying the decimals directly would exceed Spark's maximum precision and lose digits before the
    final rounding. Scaling both operands to integers keeps the product exact.
    """
    scaled_price = f"CAST({price} * 10000 AS DECIMAL(19, 0))"
    scaled_multiplier = (
        f"CAST((100 - coalesce({percent}, 0)) * 100000 AS DECIMAL(20, 0))"
    )
    return f"CAST(round({scaled_price} * {scaled_multiplier}, -7) * 1E-11BD AS DECIMAL(38, 4))"
