"""Readers and writers: input files, stored layers, audit logs and extracts."""
