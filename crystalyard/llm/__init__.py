"""Text preprocessing operators for language-model training. Nothing else in the library depends on them.

All operators read ``doc_id`` and ``text`` and handle edge cases consistently. Null text is treated as empty.
Each row is a separate document, even if its ``doc_id`` is null or duplicated. Empty input produces
an empty result with the usual schema. Operators that add columns overwrite existing columns of the same name;
all others ignore extra columns.
"""
