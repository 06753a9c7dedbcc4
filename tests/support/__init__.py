"""Test data builders, readers and naive reference implementations used to verify the jobs."""
