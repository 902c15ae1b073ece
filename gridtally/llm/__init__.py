"""Operators that prepare text for training language models: filtering, deduplication, tokenising and packing.

Documents are rows with a ``doc_id`` and a ``text``. Operators that process each text independently add their
columns to the input rows, replacing any of the same name. Operators that compare documents return one row per
``doc_id``; see ``tables.deduplicate_by_key`` for how null and duplicate ids are handled.
"""

from gridtally.execution import register_pickle_by_value

register_pickle_by_value(__name__)
