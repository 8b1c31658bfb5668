"""Models trained on trip data. Each predictive model is evaluated on a holdout period."""
