"""Analytics for scheme managers: comparisons, audits, networks, estimates and models."""
