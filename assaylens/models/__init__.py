"""Regression, prediction and clustering models fitted to the quality data."""
