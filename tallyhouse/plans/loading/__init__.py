"""Load the ledger feeds from CSV files through staging into the typed detail layer."""
