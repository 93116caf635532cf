"""Statistical models of fares, trained and applied on Spark."""
