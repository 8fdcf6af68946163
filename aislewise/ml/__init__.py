"""The reorder classifier, the recommendations built on it, and the demand forecast."""
