"""Threat hunting over session logs: behaviour facts, baselines, scan and beacon detection, and incident correlation."""
