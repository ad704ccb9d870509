"""Readers and writers. Every path may be a plain path or a Hadoop file-system URI."""
