"""Jobs that prepare sales for modelling: cleaning, imputation, encoding and splitting."""
