"""DataFrame transformations used by the import pipeline and the analyses."""
