"""Fitted models: their parameters, persistence and prediction columns."""
