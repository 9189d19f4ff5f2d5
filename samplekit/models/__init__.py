"""Income, match propensity and usage models, with their training and scoring jobs."""
