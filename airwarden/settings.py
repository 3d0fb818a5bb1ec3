"""Shared settings and defaults for alerting jobs."""

import math
from dataclasses import dataclass

METRICS = ("temperature", "humidity")

# Rule columns, in CSV file order.
BOUNDS = ("humidity_min", "humidity_max", "temperature_min", "temperature_max")
RULE_COLUMNS = ("rule_id", *BOUNDS, "code", "message")

# Topic names are a tenant prefix followed by one of these suffixes.
READINGS_SUFFIX = "_building_sensors"
TEMPERATURE_ALERT_SUFFIX = "_temperature_alert"
HUMIDITY_ALERT_SUFFIX = "_humidity_alert"
WINDOW_ALERT_SUFFIX = "_window_alert"


@dataclass(frozen=True)
class Limits:
    """Alert thresholds for individual readings. A value equal to a threshold is not a breach."""

    hot: float = 40
    dry: float = 20
    wet: float = 80


@dataclass(frozen=True)
class Windowing:
    """Event-time window size, slide interval and watermark delay, all in seconds."""

    size: int = 60
    slide: int = 30
    delay: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"the slide must be positive and at most the window size: {self}"
            )
        if self.delay < 0:
            raise ValueError(f"the watermark delay must not be negative: {self}")

    @property
    def pane(self) -> int:
        """Pane size in seconds: the longest interval whose readings all belong to the same windows."""
        return math.gcd(self.size, self.slide)


@dataclass(frozen=True)
class TopicNames:
    """The reading and alert topic names for a tenant."""

    readings: str
    temperature_alerts: str
    humidity_alerts: str
    window_alerts: str

    @classmethod
    def with_prefix(cls, prefix: str) -> "TopicNames":
        return cls(
            readings=prefix + READINGS_SUFFIX,
            temperature_alerts=prefix + TEMPERATURE_ALERT_SUFFIX,
            humidity_alerts=prefix + HUMIDITY_ALERT_SUFFIX,
            window_alerts=prefix + WINDOW_ALERT_SUFFIX,
        )


DEFAULT_LIMITS = Limits()
DEFAULT_WINDOWING = Windowing()
