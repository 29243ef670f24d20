"""DataFrame -> DataFrame steps of the trip models."""
