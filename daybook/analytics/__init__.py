"""Statistical estimates and models built from the ledger and its log."""
