"""ML models that complement the rules. All are interpretable enough to explain a day's score."""
