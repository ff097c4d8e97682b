"""DataFrame-to-DataFrame steps: tables, encoders, text, splits, metrics, models."""
