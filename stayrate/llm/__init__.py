"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and selects only the columns it
needs, so extra columns never cause name collisions. An empty input produces an empty result.
"""
