"""Data sources and sinks: schemas, input directories and keyed tables."""
