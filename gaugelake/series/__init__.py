"""Per-device time series analyses."""
