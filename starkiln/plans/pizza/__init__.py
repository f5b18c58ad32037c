"""Data cleaning and exploratory price analysis for a pizzeria's point-of-sale export."""
