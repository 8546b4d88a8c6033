"""DataFrame-to-DataFrame transformations, independent of storage locations."""
