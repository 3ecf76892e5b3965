"""Readers and writers: raw dumps, stage tables and exports."""
