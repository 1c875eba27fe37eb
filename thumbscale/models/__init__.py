"""Model-based estimators. Each aggregates the reviews to counts once, materializes them and iterates over them."""
