"""Claim workflow requests, applied in batch with the same result as sequential processing."""
