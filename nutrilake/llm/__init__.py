"""Preparation of training text: token counts, language, toxicity and quality scores, licence
scans, deduplication, decontamination, sequence packing and vector search.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables of a
folder. Rows with null or empty text are always kept, with the result that the operator states.
"""
