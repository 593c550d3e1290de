"""Preparing text for language-model training: filtering, de-duplication, scoring, formatting, packing."""
