"""Preparing text for training language models: cleaning, scoring, mixing, encoding."""
