"""Preparing training text: language, toxicity and personal data, duplicates,
source mixing, token storage, packing and vector search, as Spark jobs."""
