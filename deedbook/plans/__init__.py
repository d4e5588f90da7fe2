"""Batch jobs that read and write the lake. Each one is safe to rerun after an interruption."""
