"""DataFrame -> DataFrame operators: cleaning, features, series analysis, profiles, reports, metrics."""
