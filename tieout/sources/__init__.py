"""Readers and writers for files, uploads, exports, stored tables and staged intermediate results."""
