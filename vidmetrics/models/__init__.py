"""View growth and playlist suggestion models, evaluated against simple baselines on a time-based holdout."""
