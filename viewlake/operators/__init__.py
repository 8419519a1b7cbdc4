"""DataFrame -> DataFrame operators over the traffic tables."""
