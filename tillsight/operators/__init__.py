"""DataFrame-to-DataFrame operators: cleaning, features, profiling, reports, dashboard."""
