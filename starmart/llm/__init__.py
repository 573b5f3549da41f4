"""Operators that prepare a text corpus for training a language model.

The input is a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting operators read only these two
columns, and operators that filter or transform documents pass all other columns through unchanged, so extra columns
cannot collide with internal names. Null text is treated as empty, and an empty input produces an empty result.

Operators that take a ``Scratch`` materialize the tables backing their result in it. Consume the result before
releasing the ``Scratch``.
"""
