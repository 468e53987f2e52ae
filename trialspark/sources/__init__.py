"""Readers and writers: file namespaces with commit markers, column catalogs, JDBC tables and queries."""
