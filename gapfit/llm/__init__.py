"""Operators that turn a corpus of documents into training data for language models.

Document tables have an integer ``doc_id`` and a string ``text``. Other columns are passed through
or ignored, and output columns overwrite input columns of the same name. A *word* is a sequence of
characters other than ASCII whitespace. Words, shingles and texts are compared by 64-bit hashes.
"""

from gapfit.functions.batches import register_pickle_by_value

register_pickle_by_value(__name__)
