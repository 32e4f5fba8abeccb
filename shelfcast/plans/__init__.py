"""Sales forecasting batch jobs, built from the operators and models."""
