"""DataFrame transformations. None of them processes a whole table or key in a single task."""
