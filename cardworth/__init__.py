"""Price modelling for trading-card catalogues on Apache Spark."""

__version__ = "0.1.0"
