"""DataFrame transformations: normalization, aggregation, ranking, chart data and store items."""
