"""Intermediate tables of the document operators in the shared scratch folder."""

from blotter.session import stored

__all__ = ["stored"]
