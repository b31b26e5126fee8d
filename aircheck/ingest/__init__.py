"""Transform raw API responses into messages, enriched documents, broadcasts and dimensions."""
