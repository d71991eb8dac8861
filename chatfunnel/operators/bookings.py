"""Bookings made by the bot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import matches


def bot_appointments(appointments: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bookings with a lead whose source matches the booking pattern, any tenant."""
    return appointments.filter(F.col("lead_id").isNotNull()
                               & matches(F.col("source"), cfg.booking_pattern))


def booked_leads(appointments: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct leads with at least one bot booking, at any time."""
    return bot_appointments(appointments, cfg).select("lead_id").distinct()
