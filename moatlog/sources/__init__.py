"""Data sources and sinks: landing files, lookup tables, the log store and exports."""
