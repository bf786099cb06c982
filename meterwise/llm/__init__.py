"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. The following
rules apply unless its docstring states otherwise:

* Null text is treated as empty, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result, regardless of their names. Operators that return documents
  pass them through; operators that return a report drop them.
"""
