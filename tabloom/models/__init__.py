"""Estimators that fit on a DataFrame, and the lightweight models they return."""
