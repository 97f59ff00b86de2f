"""DataFrame-to-DataFrame operators over the stop ledger, the raw log and submissions."""

from checkpost.operators import (
    assessment,
    breakdowns,
    cleaning,
    joins,
    ledger,
    lookups,
    metrics,
    patterns,
    posts,
    prediction,
    quality,
    ranking,
    reports,
    vehicles,
)

__all__ = [
    "assessment",
    "breakdowns",
    "cleaning",
    "joins",
    "ledger",
    "lookups",
    "metrics",
    "patterns",
    "posts",
    "prediction",
    "quality",
    "ranking",
    "reports",
    "vehicles",
]
