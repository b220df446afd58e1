"""Batch jobs that read from an input folder and write tables to an output folder."""
