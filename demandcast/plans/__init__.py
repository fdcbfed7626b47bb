"""Composite jobs built from the operators: extraction, features, horizon,
model training and scoring, reports, and the whole application run."""
