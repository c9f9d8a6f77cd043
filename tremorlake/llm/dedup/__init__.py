"""Exact and near-duplicate detection for documents and lines."""
