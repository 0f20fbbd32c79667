"""Data quality: checks on pages and records before a load, and on the fact table after it."""
