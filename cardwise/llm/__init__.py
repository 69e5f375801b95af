"""Operations on text corpora for training language models.

Cleaning (quality rules, near-duplicate removal, pseudonyms, secret scans),
mixing of sources, tokenization, language-model scores, a compact store for
token ids and exact vector search. Every operator takes DataFrames and
returns DataFrames; ``cardwise.llm.jobs`` applies each to a folder of tables.
"""
