"""DataFrame operators of the forecast accuracy pipeline."""
