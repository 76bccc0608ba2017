"""Business codes and settings specific to each sales organisation."""

from dataclasses import dataclass
from datetime import datetime, time

# Product types in the catalogue.
SKU = "S"
PRODUCT_LINE = "P"

# ERP status codes.
ACTIVE_SHIP_TO = "S"
ACTIVE_QUOTE = "A"
DISCONTINUED_STOCK = "D"

# Maximum lengths of catalogue codes.
MAX_SKU_LENGTH = 25
MAX_LINE_LENGTH = 3


@dataclass(frozen=True)
class Rules:
    """Settings for ERP extraction, audit columns, publishing and retention."""

    country: str = "CN"
    list_price_group: int = 20316
    quote_types: tuple[str, ...] = ("F", "E", "D", "P")
    parent_quote_type: str = "F"
    dummy_quote_types: tuple[str, ...] = ("D", "P")
    dummy_ship_to: int = 90714
    business_unit: str = "BID"
    operator: str = "System"
    action_retention_months: int = 3
    night_starts: time = time(18)
    night_ends: time = time(6)

    def is_night(self, moment: datetime) -> bool:
        """Return whether ``moment`` is in the night window, when exports also include prices starting the next day."""
        time_of_day = moment.time().replace(microsecond=0)
        return time_of_day >= self.night_starts or time_of_day <= self.night_ends


DEFAULT_RULES = Rules()
