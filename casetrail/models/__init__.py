"""Prediction, recommendation and clustering models trained on clickstream data."""
