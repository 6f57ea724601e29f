"""Streaming and incremental jobs: the daily reports kept current while lines arrive."""
