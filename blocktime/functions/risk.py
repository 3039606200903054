"""Delay labels, ensemble probabilities and risk grades."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from blocktime.functions.numbers import nan_to_null

DELAY_THRESHOLD_MINUTES = 15

# Probabilities above this threshold are classified as delays.
DECISION_THRESHOLD = 0.5

PRE_DEPARTURE, IN_FLIGHT = PHASES = ("pre", "in")
HIGH, MEDIUM, LOW = "High", "Medium", "Low"


@dataclass(frozen=True)
class ThresholdScale:
    """Named grades with inclusive lower bounds in descending order, plus a default grade."""

    lower_bounds: dict[str, float]
    otherwise: str

    def grade(self, value: Column) -> Column:
        """Map a value to its grade; null maps to the lowest grade."""
        cases = [
            when(value >= bound, name) for name, bound in self.lower_bounds.items()
        ]
        return coalesce(*cases, lit(self.otherwise))

    def position(self, grade_col: str) -> Column:
        """Return the grade's rank on the scale, starting at 1 for the highest."""
        return array_position(
            lit([*self.lower_bounds, self.otherwise]), col(grade_col)
        ).cast("int")


RISK_LEVELS = ThresholdScale({HIGH: 0.7, MEDIUM: 0.5}, LOW)
RISK_CATEGORIES = ThresholdScale(
    {"High Risk": 0.75, "Medium Risk": 0.5, "Low Risk": 0.25}, "Very Low Risk"
)


def delay_label(arrival_delay: Column | str) -> Column:
    """Return 1.0 for an arrival at least 15 minutes late, 0.0 otherwise, or null if the outcome is unknown."""
    return (nan_to_null(arrival_delay) >= DELAY_THRESHOLD_MINUTES).cast("double")


def ensemble_probability(phase: str) -> Column:
    """Average a phase's random forest and GBT probabilities, falling back to whichever is non-null."""
    rf_prob = col(f"prob_rf_{phase}")
    gbt_prob = col(f"prob_gbt_{phase}")
    return coalesce((rf_prob + gbt_prob) / 2, rf_prob, gbt_prob)
