"""DataFrame -> DataFrame operators of the demand mart."""
