"""Statistical models that are fitted to the warehouse's bars and profiles."""
