"""DataFrame-to-DataFrame transformations of the risk pipeline."""
