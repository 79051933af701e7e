"""DataFrame -> DataFrame operators of the incident pipeline."""
