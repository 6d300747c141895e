"""DataFrame-to-DataFrame operators of the analytics pipeline."""
