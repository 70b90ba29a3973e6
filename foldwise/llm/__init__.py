"""Training-data operators: cleaning, deduplication, scanning, tokenizing and packing of documents.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (other
columns are ignored unless its docstring says otherwise) and treats a null text
as an empty one. ``queries`` applies each operator to a whole ``documents`` table.
"""
