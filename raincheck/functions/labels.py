"""Compute the delay label from weighted weather rules, a cap and optional deterministic noise."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DelayRule:
    """A rule that adds `hours` of delay when `condition`, a SQL predicate on measures, is true."""

    name: str
    condition: str
    hours: float

    def fires(self) -> Column:
        """Evaluate the condition, returning false instead of null for missing measures."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


# Weather thresholds and the delivery delay that each one causes.
WEATHER_RULES = (
    DelayRule("wet", "pty >= 1", 0.5),
    DelayRule("heavy_rain", "rn1 >= 1", 0.25),
    DelayRule("windy", "wsd >= 7", 0.25),
    DelayRule("extreme_temperature", "t1h < 0 OR t1h > 30", 0.5),
)

# Half-width of the uniform noise added to the training target, in hours.
TRAINING_NOISE = 0.2


@dataclass(frozen=True)
class DelayLabel:
    """Configuration for deriving a delay in hours from weather measures."""

    rules: tuple[DelayRule, ...] = WEATHER_RULES
    cap: float = 3.0
    noise: float = 0.0
    seed: int = 42

    def base(self) -> Column:
        """Return the total delay from all matching rules, limited to `cap`."""
        delays = (
            F.when(rule.fires(), rule.hours).otherwise(0.0) for rule in self.rules
        )
        return F.least(sum(delays, F.lit(0.0)), F.lit(float(self.cap)))

    def hours(self, *key_cols: str) -> Column:
        """Return the base delay plus uniform noise, clipped at zero.

        The noise is derived from a hash of the seed and `key_cols`, so a row's label is
        deterministic across jobs, partitionings and retries.
        """
        if not self.noise:
            return self.base()
        uniform = F.xxhash64(F.lit(self.seed), *key_cols) / float(2**63)
        return F.greatest(self.base() + self.noise * uniform, F.lit(0.0))
