"""Data quality jobs that detect invalid sales and inconsistencies between tables."""
