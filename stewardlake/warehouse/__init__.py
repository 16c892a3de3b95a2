"""The star schema, denormalized treatment documents, and incremental treatment updates between full loads."""
