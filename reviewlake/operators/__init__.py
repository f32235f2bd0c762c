"""DataFrame -> DataFrame transforms, grouped by area."""
