"""Reusable DataFrame transformations that are independent of the housing domain and do not publish data."""
