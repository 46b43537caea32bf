"""Ready-made jobs over a folder of input tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs from ``data_dir`` and returns its result; jobs that write (text
folders, landed tables, lists, quarantine tables) put their output in a fresh
folder under the session's shared checkpoint folder unless given a path.
"""
