"""Data sources and sinks: input tables, landed API responses and versioned output."""
