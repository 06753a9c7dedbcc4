"""Reusable DataFrame transformations. The jobs in ``claimloom.plans`` connect them to storage."""
