"""Encode and decode ERP values: CYYDDD Julian dates, HHMMSS times and amounts with implied decimals.

Encoded dates and times sort chronologically. Filters therefore compare the raw integers, which allows
predicate pushdown and data skipping, and only the matching rows are decoded.
"""

from datetime import date, datetime

FIRST_YEAR = 1900
LAST_SECOND_OF_DAY = "86399"

# Implied decimal places of ERP amounts, and the raw value of a quantity of one.
PRICE_SCALE = 4
DISCOUNT_SCALE = 5
QUANTITY_UNIT = 100


def encode_julian_date(day: date) -> int:
    """Encode a date as CYYDDD, e.g. 121166 for 2021-06-15."""
    return (day.year - FIRST_YEAR) * 1000 + day.timetuple().tm_yday


def encode_time(moment: datetime) -> int:
    """Encode a time of day as HHMMSS, e.g. 13000 for 01:30:00."""
    return moment.hour * 10000 + moment.minute * 100 + moment.second


def updated_since(date_col: str, time_col: str, moment: datetime) -> str:
    """Build a predicate for an encoded date and time at or after ``moment``, truncated to whole seconds."""
    code = encode_julian_date(moment)
    return f"({date_col} > {code} OR ({date_col} = {code} AND {time_col} >= {encode_time(moment)}))"


def julian_date_prefilter(code: str, min_date: date) -> str:
    """Build a pushdown filter that keeps all codes on or after ``min_date``, including day-of-year rollovers."""
    year = encode_julian_date(min_date) // 1000
    rollover_ranges = [
        f"{code} >= {prior_year}366 AND {code} <= {prior_year}999"
        for prior_year in (year - 2, year - 1)
    ]
    return (
        f"({code} >= {encode_julian_date(min_date)} OR {' OR '.join(rollover_ranges)})"
    )


def is_day(code: str) -> str:
    """Build a predicate that checks whether a CYYDDD code can be decoded to a date."""
    return f"({code} >= 1 AND {code} <= 999999)"


def is_valid_time(code: str) -> str:
    """Build a predicate that checks whether an HHMMSS code is a valid time of day."""
    return f"({code} >= 0 AND {code} < 240000 AND {code} % 10000 < 6000 AND {code} % 100 < 60)"


def decode_julian_date(code: str) -> str:
    """Decode a CYYDDD code to a date. Days past the end of the year roll over; other invalid codes yield null."""
    year_start = f"make_date({FIRST_YEAR} + int({code} DIV 1000), 1, 1)"
    return f"IF({is_day(code)}, date_add({year_start}, {code} % 1000 - 1), NULL)"


def decode_time(code: str) -> str:
    """Decode an HHMMSS code to seconds since midnight, or null if it is invalid."""
    return f"IF({is_valid_time(code)}, {code} DIV 10000 * 3600 + {code} DIV 100 % 100 * 60 + {code} % 100, NULL)"


def decode_timestamp(code: str, seconds: str = "0") -> str:
    """Build a timestamp from a CYYDDD date and seconds since midnight."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * (unix_date({decode_julian_date(code)}) * 86400L + {seconds}))"


def decode_amount(raw: str, scale: int) -> str:
    """Convert an integer with ``scale`` implied decimal places to an exact decimal. Any 64-bit integer fits."""
    return f"CAST(CAST({raw} AS DECIMAL(19, 0)) * 1E-{scale}BD AS DECIMAL(19, {scale}))"


def is_whole_quantity(raw: str) -> str:
    """Build a predicate that checks whether the raw quantity is a whole number of units."""
    return f"{raw} % {QUANTITY_UNIT} = 0"


def decode_quantity(raw: str) -> str:
    """Decode a quantity to units. Fractions yield null, as they would collide with an adjacent quantity break."""
    return f"IF({is_whole_quantity(raw)}, {raw} DIV {QUANTITY_UNIT}, NULL)"
