"""Training-data operators: deduplication, filtering, tokenising, packing and search over text corpora."""
