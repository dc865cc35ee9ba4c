"""DataFrame -> DataFrame transforms, one module per concern."""
