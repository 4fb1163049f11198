"""Operators that prepare large text collections for language-model training.

Documents are rows of ``doc_id, text, lang, source, n_chars``; every operator
names the columns it reads and ignores the others. The heavy work runs inside
Spark tasks; nothing that grows with the collection passes through the driver.
"""
