"""Tunable business rules, with their standard defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Date on which subscription state is evaluated when no other date is given.
DEFAULT_AS_OF = dt.date(2026, 6, 30)


@dataclass(frozen=True)
class RiskPolicy:
    """Weights and thresholds of the churn-risk score.

    Each signal adds its weight when it crosses its threshold strictly; the total is
    capped at ``cap``.  A score of ``high_from`` or more is a high band, ``medium_from``
    or more is medium, anything else low.
    """

    usage_ratio_below: float = 0.72
    usage_weight: int = 35
    failures_at_least: int = 1
    failures_weight: int = 25
    urgent_tickets_at_least: int = 2
    urgent_tickets_weight: int = 20
    csat_below: float = 3.9
    csat_weight: int = 12
    contraction_below: float = 0.0
    contraction_weight: int = 8
    cap: int = 100
    high_from: int = 55
    medium_from: int = 30


@dataclass(frozen=True)
class AnomalyPolicy:
    """Rules that flag a month of the KPI series as a revenue anomaly."""

    warmup_months: int = 4
    growth_abs_at_least: float = 8.0
    z_abs_at_least: float = 1.4
    logo_churn_at_least: float = 6.0


DEFAULT_RISK = RiskPolicy()
DEFAULT_ANOMALY = AnomalyPolicy()

# Ticket severities that count as high priority.
HIGH_PRIORITY_SEVERITIES = ("high", "critical")
