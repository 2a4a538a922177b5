"""Queries and jobs: each reads a source folder and composes the operators."""
