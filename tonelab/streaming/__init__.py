"""Streams and incremental maintenance: review ingestion, file labelling, frequency updates."""
