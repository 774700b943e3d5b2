"""Inspection of saved models and raw exports of other models."""
