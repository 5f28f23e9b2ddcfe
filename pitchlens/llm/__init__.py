"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any DataFrame;
``queries`` applies them to the ``documents``, ``pages`` and ``benchmark`` tables.
"""
