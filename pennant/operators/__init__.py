"""DataFrame-to-DataFrame operators of the scorecard engine."""
