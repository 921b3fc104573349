"""Corpus deduplication and decontamination: removal of repeated passages, repeated line spans and benchmark questions."""
