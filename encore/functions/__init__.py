"""Shared Column builders used by every analysis."""

from encore.functions.rates import (
    completion_ratio,
    engaged_flag,
    half_up_ratio,
    listen_ratio,
    rate_pct,
    round_half_up,
    unrounded_pct,
)

__all__ = [
    "completion_ratio",
    "engaged_flag",
    "half_up_ratio",
    "listen_ratio",
    "rate_pct",
    "round_half_up",
    "unrounded_pct",
]
