"""Text and IP address search over the log store, with data-skipping indexes for file pruning."""
