"""Data sources and sinks: input folders, the raw zone and the warehouse."""
