"""Operators that prepare document and conversation tables for language-model training."""
