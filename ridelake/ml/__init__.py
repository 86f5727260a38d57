"""The tip regression model: features, training, evaluation, explanations and tuning."""
