"""DataFrame -> DataFrame operators of the weigh-in-motion pipeline."""
