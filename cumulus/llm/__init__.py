"""Operators for preparing language-model training data: filtering, scoring,
redaction, deduplication, decontamination and tokenisation of text tables."""
