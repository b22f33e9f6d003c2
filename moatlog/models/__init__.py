"""Models that learn baseline behavior from the logs instead of relying on manually set thresholds."""
