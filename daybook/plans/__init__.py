"""The ledger's core computations as DataFrame transformations. They do not write any tables."""
