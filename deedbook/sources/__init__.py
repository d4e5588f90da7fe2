"""Readers and writers for landed CSV files, area lists, stored tables and exports."""
