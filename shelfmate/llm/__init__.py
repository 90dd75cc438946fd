"""Text preprocessing for language-model training, from crawl records to packed token sequences.

Unless documented otherwise, ``docs`` is a DataFrame with ``doc_id`` and ``text`` columns, null
text is treated as empty, texts are processed in full, and other columns may have any names.
"""
