"""Readers and writers: landed exports, stored layers and JDBC."""
