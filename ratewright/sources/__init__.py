"""Readers, validators and writers for the line feeds and model folders."""
