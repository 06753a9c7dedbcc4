"""Claim adjudication: coverage, rejection rules, products, pricing, limits and the ledger."""
