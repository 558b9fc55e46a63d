"""Data sources and sinks: schemas, readers, writers and versioned tables."""
