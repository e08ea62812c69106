"""The incident star schema: table definitions, storage, loading, validation and queries."""
