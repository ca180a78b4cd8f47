"""Regression, clustering, forecasting and detection models trained on price and storage data."""
