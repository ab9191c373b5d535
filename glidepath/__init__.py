"""glidepath: a Spark-native engine for rule-based portfolio allocation.

From daily index and fund bars it derives returns, trailing highs, option-delta
target weights and rebalancing signals, spreads the resulting equity exposure
over equity and bond sleeves for every market and risk profile, compounds the
portfolio against its index benchmark and publishes model portfolios
insert-if-absent. Batch, intraday and streaming runs share one set of
DataFrame transforms.
"""

from glidepath.params import StrategyParams

__all__ = ["StrategyParams"]
__version__ = "0.1.0"
