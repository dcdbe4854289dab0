"""Batch jobs that write tables or files. Each job writes only under the directory it is given."""
