"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenisation and storage.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and share these conventions:

* Other columns pass through unchanged, unless one has the same name as an output column, which overwrites it.
* IDs may be null or duplicated. Unless an operator filters rows, it returns one output row per input row.
* Texts are never truncated. Empty input produces an empty result with the usual schema.

Nothing else in Waybill depends on this package.
"""
