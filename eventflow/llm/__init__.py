"""Preparation of language-model training data: deduplication, source
mixing, toxicity and quality filters, scoring, tokenisation."""
