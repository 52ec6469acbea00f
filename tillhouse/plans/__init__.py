"""The retail dataflows and the batch jobs that run them."""
