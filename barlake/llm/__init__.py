"""Preparation of training text for language models, as Spark jobs."""
