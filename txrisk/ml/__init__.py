"""ML models: the isolation forest, its scaler and persistence, and supervised models trained on analyst labels."""
