"""Models trained on the level data to impute missing values and flag anomalies for review."""
