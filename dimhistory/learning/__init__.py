"""Models trained on the change log, with feature engineering and fitting done in Spark."""
