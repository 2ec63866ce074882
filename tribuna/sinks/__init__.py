"""Writers: the versioned warehouse and the append-only run ledger."""
