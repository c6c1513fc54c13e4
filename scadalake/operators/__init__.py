"""DataFrame operators: quality, cleaning, quantiles, star schema, analytics, ML."""
