"""The business thresholds that decide which trips are trusted."""

from dataclasses import dataclass

DEFAULT_YEAR = 2022


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds for the trusted layer.

    Attributes:
        iqr_multiplier: How many interquartile ranges a value may lie beyond the quartiles.
        max_distance: Trips of this many miles or more are dropped regardless of the IQR fences.
        max_fare: The equivalent limit for fares, in dollars.
        default_passengers: Fill value for a missing passenger count.
    """

    iqr_multiplier: float = 1.5
    max_distance: float = 100.0
    max_fare: float = 500.0
    default_passengers: int = 1

    def __post_init__(self) -> None:
        if self.iqr_multiplier < 0:
            raise ValueError(
                f"iqr_multiplier must not be negative, got {self.iqr_multiplier}"
            )


DEFAULT_RULES = CleaningRules()
