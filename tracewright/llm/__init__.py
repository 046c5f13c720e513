"""Operators for preparing language-model training text: de-duplication, decontamination, filtering, counting, packing and scoring."""
