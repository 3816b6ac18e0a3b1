"""Exact reports, implemented as DataFrame transformations that never modify stored tables."""
