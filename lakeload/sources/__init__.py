"""Data sources and sinks: databases, file directories and catalog tables."""
