"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all follow these rules:

* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` sorts last. Duplicate rows are treated as separate documents.
* Extra columns never affect a result, regardless of their names. Reports omit them, and
  functions that filter or rewrite documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
