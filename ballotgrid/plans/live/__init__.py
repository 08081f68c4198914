"""Batch jobs for the provisional vote count. See `ballotgrid.streaming` for continuous processing."""
