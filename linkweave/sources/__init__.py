"""Readers of the workload's inputs and writers of its interchange files."""
