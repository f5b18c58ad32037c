"""Geometric shape measurements: fill missing labels and summarise sizes."""
