"""Parameters shared by the analyses.

All analyses read their constants from one frozen object so that a run can
change, say, the analysis window without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisConfig:
    """Window bounds, thresholds, caps and offsets used by the analyses.

    The analysis window is half-open: ``window_start <= purchase < window_end``.
    Both bounds must fall on the first day of a month so that a month is never
    split between the two sides of the window.
    """

    window_start: dt.datetime = dt.datetime(2017, 1, 1)
    window_end: dt.datetime = dt.datetime(2018, 9, 1)
    delay_cap_days: int = 30
    cohort_offsets: tuple[int, ...] = (1, 2, 3, 6, 9, 12)
    rfm_tiles: int = 5
    seller_tiles: int = 4
    # Pareto bands as (label, upper percentile of rank), evaluated in order.
    pareto_bands: tuple[tuple[str, int], ...] = (
        ("Top 1%", 1),
        ("Top 5%", 5),
        ("Top 10%", 10),
        ("Top 25%", 25),
        ("Top 50%", 50),
    )
    pareto_rest_label: str = "Bottom 50%"
    risk_review_threshold: float = 4.0
    risk_on_time_threshold: float = 85.0
    critical_review_threshold: float = 3.5
    critical_on_time_threshold: float = 80.0
    risk_limit: int = 50
    top_sellers_limit: int = 50
    top_customers_limit: int = 20
    top_categories_limit: int = 15
    busy_month_threshold: int = 100

    def __post_init__(self) -> None:
        for bound in (self.window_start, self.window_end):
            if bound.day != 1 or bound.time() != dt.time(0):
                raise ValueError(f"window bound {bound} is not the start of a month")
        if self.window_start >= self.window_end:
            raise ValueError("window_start must precede window_end")


DEFAULT_CONFIG = AnalysisConfig()
