"""DataFrame -> DataFrame steps of the listening model."""
