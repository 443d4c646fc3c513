"""Readers and writers: bronze batches, raw responses, thread snapshots and the silver/gold lake."""
