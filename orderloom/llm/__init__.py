"""Operators that prepare a text corpus for training language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these conventions:

* Every input row is a document. Duplicate rows and rows with a null id each get their own result.
* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Reports ignore extra columns and filters preserve them, regardless of their names.

Nothing else in the library imports this package.
"""
