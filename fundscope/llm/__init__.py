"""Jobs that prepare text corpora for training language models: duplicates, filters, secrets, mixing and token files."""
