"""Composed jobs: stage graphs, the end-to-end catalogue build and per-query entry points."""
