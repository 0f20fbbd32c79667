"""Approximate and statistical methods: sketches, sampling, forecasts, and store and item models."""
