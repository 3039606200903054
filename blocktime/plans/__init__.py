"""Batch jobs. Each reads its inputs, applies operators, writes tables to a lake and reports metrics."""
