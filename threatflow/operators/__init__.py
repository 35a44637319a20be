"""DataFrame-to-DataFrame transformations. Operators never write to tables."""
