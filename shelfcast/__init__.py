"""Shelfcast: feature engineering, training and scoring for item-outlet sales forecasts on Spark."""

__version__ = "0.1.0"
