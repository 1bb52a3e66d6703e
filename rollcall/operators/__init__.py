"""DataFrame -> DataFrame operators of the enrollment pipeline."""
