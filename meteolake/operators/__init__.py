"""DataFrame-to-DataFrame transformations, grouped by layer."""
