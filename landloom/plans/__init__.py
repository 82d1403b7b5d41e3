"""Idempotent batch jobs. Each takes its inputs and an output directory and writes its results there."""
