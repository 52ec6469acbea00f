"""Readers, writers and job state persisted between runs."""
