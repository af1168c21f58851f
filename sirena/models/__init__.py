"""Imputation, forecasting and clustering models trained on incident data."""
