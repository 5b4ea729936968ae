"""LLM training data preparation: document filtering, scanning, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators treat null text as empty
and read only the columns they reference by name, so extra columns cannot cause name collisions.
"""
