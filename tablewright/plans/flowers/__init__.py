"""Flower classification from four measurements."""
