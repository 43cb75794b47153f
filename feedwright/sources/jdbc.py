"""Database tables as sources, over JDBC with caller-supplied connections."""

from feedwright.sinks.tables import JdbcTable, read_jdbc

__all__ = ["JdbcTable", "read_jdbc"]
