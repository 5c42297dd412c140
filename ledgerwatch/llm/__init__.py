"""Preparing text corpora for language-model training: scans, filters, de-duplication,
decontamination, mixing and sharding, each over a whole table of documents."""
