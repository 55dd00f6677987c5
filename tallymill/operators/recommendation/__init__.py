"""Movie recommendations: matrix factorisation, tuning, and model-based and baseline ranking."""
