"""DataFrame transformations; none of them writes to user tables."""
