"""Ship-tos: the customer addresses that the store serves, and their status in the ERP."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import equals, literal
from pricebook.operators.joins import never_broadcast, restrict_to_keys
from pricebook.operators.mutations import update_matching
from pricebook.rules import ACTIVE_SHIP_TO


def select_ship_tos(ship_tos: DataFrame, status: str | None = None) -> DataFrame:
    """Return the ``st`` of each ship-to, optionally filtered by status."""
    if status is not None:
        ship_tos = ship_tos.filter(equals("status", status))
    return ship_tos.select("st")


def filter_active_addresses(addresses: DataFrame, ship_tos: DataFrame) -> DataFrame:
    """Return the addresses that are active in the ERP and whose ship-to is active in the store."""
    active_addresses = addresses.filter(equals("status", ACTIVE_SHIP_TO))
    return restrict_to_keys(
        active_addresses,
        never_broadcast(select_ship_tos(ship_tos, ACTIVE_SHIP_TO)),
        ["st"],
        unique=True,
    )


def lookup_ship_to_status(addresses: DataFrame, ship_tos: DataFrame) -> DataFrame:
    """Return the ERP ``status`` of each ship-to that has one, taking the minimum if its rows conflict."""
    statuses = (
        addresses.filter("status IS NOT NULL")
        .groupBy("st")
        .agg(F.expr("min(status) AS status"))
    )
    return statuses.join(never_broadcast(select_ship_tos(ship_tos)), "st")


def set_ship_to_status(
    ship_tos: DataFrame, statuses: DataFrame, moment: datetime
) -> DataFrame:
    """Set the status and update time of every ship-to in ``statuses``, even if unchanged. The operator is preserved."""
    updates = {"status": "new_status", "updated_date": literal(moment)}
    return update_matching(
        ship_tos,
        never_broadcast(statuses.selectExpr("st", "status AS new_status")),
        ["st"],
        updates,
    )
