"""Column expressions for text parsing, epoch timestamps and page sequences."""
