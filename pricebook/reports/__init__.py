"""Read-only analyses of the ERP extracts and the price store."""
