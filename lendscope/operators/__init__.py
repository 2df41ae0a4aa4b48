"""DataFrame operators: running totals, quantiles, profiles, bins, encodings, sampling, metrics, learners."""
