"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that return their input
rows preserve all other columns; output columns overwrite input columns of the same name.
"""
