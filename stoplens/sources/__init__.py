"""Reading and writing: raw stop logs, the ledger table and result tables."""
