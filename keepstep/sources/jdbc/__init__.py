"""JDBC sources and targets for relational database tables.

Rows are transferred by Spark's JDBC reader and writer over parallel connections. A direct connection
is used only for metadata, aggregates and the statements that apply staged rows.
"""

__all__ = []
