"""Readers and writers: input tables, text files, line streams, sequences and topics."""
