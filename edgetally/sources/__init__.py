"""Readers and writers. Paths may be local or any filesystem URI that Spark supports."""
