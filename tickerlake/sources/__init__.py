"""Readers and writers for captured responses, bronze data, persisted tables and scratch space."""
