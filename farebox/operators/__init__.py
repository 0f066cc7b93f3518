"""DataFrame -> DataFrame steps of the trip lake."""
