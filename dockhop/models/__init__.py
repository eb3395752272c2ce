"""Forecasting, regression and clustering models for planning and parameter tuning."""
