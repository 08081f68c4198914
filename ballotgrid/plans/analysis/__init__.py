"""Audits, comparisons, estimates and models built on the vote count."""
