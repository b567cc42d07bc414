"""Preparing text corpora for language-model training.

Each module holds one operator on documents (``doc_id``, ``text``) or pages
(``page_id``, ``url``, ``html``); :mod:`tessera.llm.queries` applies them to a
folder of tables with production settings.

Operators select the columns they need by name, so further columns of any name
do no harm. A NULL text counts as an empty one unless an operator says otherwise.
"""
