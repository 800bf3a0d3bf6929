"""Training-text preparation: deduplication, extraction, scoring, mixing and packing of documents."""
