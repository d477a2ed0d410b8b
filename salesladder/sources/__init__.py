"""Declared schemas, table readers, order-document parsing and writers."""
