"""Operators that turn a text corpus into training data for language models.

Input: ``html_extraction``. Filters: ``language_id``, ``url_filter``, ``toxicity``, ``decontamination``. Duplicates:
``simhash``, ``embedding_dedup``. Privacy: ``secret_scan``, ``pseudonyms``. Words: ``spelling``, ``lexical_search``.
Tokens: ``bpe``, ``token_files``. ``queries`` applies each of them to a folder of tables, and ``workers`` sets a session
up for them. The rest of the library does not depend on this package.

An operator that works row by row adds one column, named by its ``output`` argument, and passes all others on whatever
their names. A column that has that name already stays, with the prefix ``input_``. Repeated rows stay and get equal
results, and an empty table gives an empty result. Bytes that are not valid UTF-8 are read as U+FFFD.
"""
