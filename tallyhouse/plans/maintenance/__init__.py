"""Incremental table maintenance for new sales batches and customer updates. Every step is idempotent."""
