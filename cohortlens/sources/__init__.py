"""Readers and writers for the raw lines, the model and the job outputs."""
