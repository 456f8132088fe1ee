"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Every operator reads only the specified columns, so extra
columns never collide with its internal ones, and empty input produces empty output. Unless documented otherwise,
null text is treated as empty and ids are handled as in :func:`pricegrove.llm.corpus.deduplicate_by_id`.
"""
