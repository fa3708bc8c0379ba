"""Batch jobs that take paths, validate their input, write their outputs and read them back."""
