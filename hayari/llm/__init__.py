"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer `doc_id` and a `text`. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- operators that compare documents deduplicate on `doc_id` (`corpus.deduplicate_by_doc_id`), while
  per-document operators return a result for every row, including duplicates and null ids;
- other columns are never read, so their names cannot collide, and empty input gives empty output.
"""
