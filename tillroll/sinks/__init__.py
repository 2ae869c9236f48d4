"""Output sinks: keyed stores, chart datasets and catalog tables."""
