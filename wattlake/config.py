"""One frozen configuration object for every job.

The defaults describe the market conventions the analyses rely on: a decision
deadline one hour before each interval (intraday) or 18:00 local time on the
previous day (day-ahead), one- and two-day weather leads, a one-hour
publication lag for outturn, and a 90-day training window refitted every 30
days.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Weather variables carried into the mart, in output order.
WEATHER_VARIABLES = (
    "wind_speed_100m",
    "wind_direction_100m",
    "wind_gusts_10m",
    "temperature_2m",
    "surface_pressure",
)

# Business-type codes of outage notices and their readable kind.
OUTAGE_KINDS = {"A53": "Planned maintenance", "A54": "Unplanned outage"}

# The five market datasets landed from the transparency platform.
MARKET_DATASETS = ("forecast", "actual", "imbalance", "day_ahead", "load")

# Markets that a schedule can be submitted to, each with its own deadline.
HORIZONS = ("intraday", "day_ahead")

# Renewable technologies with a published generation forecast.
RENEWABLES = ("Solar", "Wind Onshore", "Wind Offshore")


@dataclass(frozen=True)
class MarketConfig:
    technology: str = "Wind Offshore"
    default_tz: str = "Europe/Brussels"
    horizon: str = "intraday"
    # intraday deadline: this many minutes before the interval starts
    intraday_lead_minutes: int = 60
    # day-ahead deadline: local wall-clock time on the previous day
    day_ahead_hour: int = 18
    day_ahead_minute: int = 0
    weather_leads: tuple[int, ...] = (1, 2)
    weather_variables: tuple[str, ...] = WEATHER_VARIABLES
    n_site_columns: int = 5
    publication_lag_minutes: int = 60
    outturn_lag_hours: tuple[int, ...] = (2, 3, 4, 6, 12, 24)
    persistence_hours: int = 2
    neighbour_steps: tuple[int, ...] = (-3, -1, 1, 3)
    retrain_days: int = 30
    window_days: int | None = 90
    min_history_days: int = 90
    use_tso_feature: bool = True
    objective: str = "euros"
    cost_weighting: bool = True
    weight_clip_quantile: float = 0.99
    weight_floor: float = 0.05
    tau_bounds: tuple[float, float] = (0.05, 0.95)
    cut_in_ms: float = 3.0
    rated_ms: float = 12.5
    cut_out_ms: float = 25.0
    max_site_distance_deg: float = 6.0
    last_interval_hours: float = 0.25
    intervals_per_day: int = 96
    boosting_rounds: int = 300
    learning_rate: float = 0.06
    max_depth: int = 5
    n_bins: int = 255
    seed: int = 0
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        if self.horizon not in HORIZONS:
            raise ValueError(f"unknown horizon {self.horizon!r}")
        if self.window_days is not None and self.window_days < self.min_history_days:
            raise ValueError(
                f"training window of {self.window_days} days is shorter than the "
                f"minimum history of {self.min_history_days} days"
            )
        floor = (self.intraday_lead_minutes + self.publication_lag_minutes) / 60.0
        for h in self.outturn_lag_hours:
            if h < floor:
                raise ValueError(
                    f"outturn lag of {h} h is below the lead plus publication lag ({floor} h)"
                )

    def with_(self, **changes) -> "MarketConfig":
        from dataclasses import replace

        return replace(self, **changes)


DEFAULT_CONFIG = MarketConfig()
