"""Intermediate tables of the corpus operators, kept where those of the whole library are."""

from flowmetrics.sources.scratch import saved, shared_folder

__all__ = ["saved", "shared_folder"]
