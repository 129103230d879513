"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of texts: near-copy
detection, decontamination, language, quality and toxicity models, licence
scans, rule-based checks, language-model scores, sequence packing and chat
formatting. :mod:`starmart.llm.queries` applies them to the corpus tables.
"""
