"""Column-level functions: AQI levels and labels, rounding, landed-text parsing."""
from airledger.functions.numeric import percentage, round2

__all__ = [
    "percentage",
    "round2",
]
