"""Models trained on historical shipments and invoices to capture patterns that fixed rules cannot express."""
