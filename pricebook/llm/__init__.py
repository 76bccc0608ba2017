"""Text preprocessing for language model training: filtering, deduplication, search, mixing and packing."""
