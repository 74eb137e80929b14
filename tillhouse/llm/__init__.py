"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and packing.

Document operators read the ``doc_id`` and ``text`` columns and handle edge cases consistently:

* Null text is treated as an empty string, and an empty input produces an empty result.
* Other columns pass through, but are overwritten by any output column with the same name.
* Filtering and deduplication treat identical rows as a single document:
  each gets the same result, and none is flagged as a duplicate of the others.
* Rows with the same ID but different text are evaluated separately. Null IDs sort last.
"""
