"""Models that are trained and scored on the warehouse tables."""
