"""Data quality checks on the inputs: records dropped by cleaning, changes made by batches, and inconsistencies."""
