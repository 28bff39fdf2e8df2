"""DataFrame operators: validation, detectors, cadence, spend, feed and reports."""
