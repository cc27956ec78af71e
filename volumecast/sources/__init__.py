"""Readers and writers: the ticket export, stored tables, the model catalog and the
prediction log."""
