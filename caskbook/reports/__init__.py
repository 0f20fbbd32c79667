"""Exact reports over the fact table: the two standard views, trends, dimensions, basket analysis and geography."""
