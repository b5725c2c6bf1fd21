"""Jobs that turn raw documents and web pages into training data.

Each module holds one operator that works on any DataFrame with the columns it
names; :mod:`staylens.llm.queries` applies them to the tables of a data folder.
"""
