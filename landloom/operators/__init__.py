"""DataFrame-to-DataFrame transformations. Writing the results is left to the caller."""
