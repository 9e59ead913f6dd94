"""Price analytics: spreads, outliers, percentiles, indexes, ratings and dashboard metrics."""
