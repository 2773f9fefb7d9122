"""Control-table driven warehouse loads and utility consumption baselines on Spark."""

__version__ = "0.1.0"
