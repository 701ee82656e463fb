"""Machine learning models for play styles, churn, gold imputation, recommendations and forecasting."""
