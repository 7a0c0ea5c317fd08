"""Clustering, classification and regression models trained on tracking data."""
