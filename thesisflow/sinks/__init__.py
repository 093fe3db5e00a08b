"""Writers for reports, catalog files and outbox tables."""
