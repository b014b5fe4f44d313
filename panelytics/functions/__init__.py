"""Column expressions shared by the analyses."""

from panelytics.functions.exact import (
    EXACT,
    MONEY,
    decimal_lit,
    exact,
    exact_mean,
    pct_change,
    ratio,
    round_money,
    whole_units,
)
from panelytics.functions.calendar import week_start, year_utc
from panelytics.functions.moments import ls_slope, pearson

__all__ = ["EXACT", "MONEY", "decimal_lit", "exact", "exact_mean", "ls_slope", "pct_change",
           "pearson", "ratio", "round_money", "whole_units", "week_start", "year_utc"]
