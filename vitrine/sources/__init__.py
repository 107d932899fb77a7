"""Readers and writers: raw tables, landing files, snapshot store, envelopes."""
