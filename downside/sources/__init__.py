"""Readers and writers: landed tables, stored pages, vendor batches, CSV lines, layers."""
