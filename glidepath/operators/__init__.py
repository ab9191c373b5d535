"""DataFrame -> DataFrame operators of the allocation engine."""
