"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns; some also read ``lang`` or
``source``. Output columns overwrite existing columns of the same name, and all other columns pass through
regardless of their names. Results are independent of input partitioning and row order.
"""
