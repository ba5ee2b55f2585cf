"""DataFrame operators: profiling, sampling, features, scoring, metrics and message handling."""
