"""Column-level functions: parsing, money, log fields and classification rules."""
