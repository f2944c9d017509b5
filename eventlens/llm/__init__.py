"""Training-data operators: deduplication, packing, filtering, sanitising,
classification, search and tokenisation of text corpora."""
