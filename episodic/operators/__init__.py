"""DataFrame-in, DataFrame-out operators over the catalogue."""
