"""Models for purchase propensity, click imputation, spend response and media mix."""
