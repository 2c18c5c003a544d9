"""Reading source tables and landing datasets."""
