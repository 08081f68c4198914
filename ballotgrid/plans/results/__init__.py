"""Official results computed from the stored turnout and tallies."""
