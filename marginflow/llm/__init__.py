"""Training-data preparation: deduplication, screening, labelling and packing of text corpora."""
