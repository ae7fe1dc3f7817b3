"""Operators: DataFrame-to-DataFrame transformations that do not write output tables."""
