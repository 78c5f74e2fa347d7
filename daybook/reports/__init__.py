"""Accounting reports: Form 101 views, ledger totals, statements and currency positions."""
