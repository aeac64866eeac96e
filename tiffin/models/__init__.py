"""Forecasting, scoring and segmentation models trained on warehouse data."""
