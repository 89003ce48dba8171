"""Readers for the HR source, the directory, the token ledger and the request log."""
