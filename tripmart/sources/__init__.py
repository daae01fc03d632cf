"""Readers and writers: the landing area, layered tables, exports and serving loads."""
