"""Preparing text corpora for language-model training: archiving, counting, cleaning, joining, mixing, packing, searching."""
