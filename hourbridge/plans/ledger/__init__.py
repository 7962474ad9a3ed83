"""Work ledger jobs: posting, retracting, backfilling and auditing."""
