"""DataFrame operators of the ledger pipeline."""
