"""Shared operator utilities: input normalization, staging tables, and executor-side helpers."""
