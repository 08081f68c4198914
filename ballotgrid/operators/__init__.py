"""Reusable DataFrame transformations. They take their inputs as arguments and do not publish output."""
