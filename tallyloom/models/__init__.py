"""Predictive models.

Features are built with DataFrames and models are fitted with Spark ML on the full training set.
Each model trains only on data available at its cutoff. Actual outcomes after the cutoff are
returned alongside the predictions, so every run is also a backtest.
"""
