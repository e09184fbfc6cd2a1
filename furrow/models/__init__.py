"""Models fitted to sensor readings: faults, forecasts, risks, clusters, offsets and drift."""
