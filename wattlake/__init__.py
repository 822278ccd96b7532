"""wattlake: electricity-market analytics on Spark.

Turns revised market series and archived weather forecasts into point-in-time
tables, prices forecast errors through imbalance settlement, backtests
walk-forward wind forecasts and runs data-quality checks and market reports.
Every operator takes DataFrames keyed by zone (and technology where relevant),
so many bidding zones run in one Spark job.
"""

from wattlake.config import MarketConfig, DEFAULT_CONFIG

__all__ = ["MarketConfig", "DEFAULT_CONFIG"]
