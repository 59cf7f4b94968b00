"""Reports and models built on the warehouse tables.

Each takes a mapping of table name to DataFrame, as returned by :meth:`Warehouse.read_all`. Stored
tables are not assumed to be clean: fact rows are deduplicated, and any foreign key may be null or
orphaned.
"""
