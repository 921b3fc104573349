"""Text tokenization and compressed storage of token ids."""
