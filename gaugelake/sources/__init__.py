"""Data sources and sinks: topics, data lakes, state tables and temporary storage."""
