"""Preparing training data for language models: cleaning, de-duplication, mixing, packing, token files."""
