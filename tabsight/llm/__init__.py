"""Operators for preparing language-model training data: filtering, matching, mixing, scoring and encoding."""
