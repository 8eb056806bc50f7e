"""Readers: JSON documents, CSV zones, seed tables and indicator APIs."""
