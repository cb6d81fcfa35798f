"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame:
licence scans, subword encoding, shared passages, benchmark decontamination,
toxicity, near-duplicate texts, token counts, near-duplicate vectors, language
identification, chat formatting, text quality, spelling variants and the repair of
conversations. ``queries`` applies them to the stored
tables. Tables of texts have the columns ``doc_id`` and ``text``; other columns
are ignored unless a function says that it keeps them.
"""
