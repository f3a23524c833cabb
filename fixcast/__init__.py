"""Fixcast: predict from a bug tracker's change history which bugs will get fixed, on Spark."""

__version__ = "0.1.0"
