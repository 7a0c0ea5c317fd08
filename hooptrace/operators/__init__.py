"""Reusable DataFrame operators for ordered, spatial and graph data."""
