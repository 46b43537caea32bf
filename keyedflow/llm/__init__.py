"""Operators that prepare text corpora for training language models.

Each module holds one operator: language identification (``languages``), chat
logs (``chats``), repeated lines (``lines``), nearest vectors (``nearest``),
shard placement (``shards``), near-copies by SimHash (``simhash``), document
version sketches (``sketches``), repeated passages (``passages``), sequence
packing (``packing``), source mixing (``mixing``), conversation repair
(``dialogues``), periodic runs of words (``runs``) and web archives
(``archives``). ``jobs`` applies them to whole tables.
"""
